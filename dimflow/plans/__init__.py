"""Ready-made queries, each a function of a session and a folder with one `<table>.parquet` per table.

The folder is only read. A query that changes the store does so in a working copy below the session's
checkpoint folder and takes its result from what it wrote there.

Beside each module, `<module>_sql.py` states the same results in DuckDB SQL, for the tests to compare.
"""
