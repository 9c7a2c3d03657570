"""Write and read WARC archives through a chunk table, so no payload has to fit in memory.

A payload is stored as (record_id, chunk_no, data) rows. The writer streams them into a gzip member after
the record header, and the reader splits a stream back into rows; both compute the digest incrementally.
Tasks open archives through `pyarrow.fs`, so a location must be a shared directory or an HDFS, S3 or GCS URI.
"""

import hashlib
import io
import math
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimflow import files
from dimflow.llm import warc_format
from dimflow.llm.arrays import rows_to_batches, iter_rows
from dimflow.llm.corpus import text_or_empty
from dimflow.operators.joins import lookup, union_all
from dimflow.scratch import materialize, scratch_scope

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 28
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 1
RESPONSE, REVISIT = "response", "revisit"

_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.string(),
        "refers_to_record": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "running_bytes": pa.int64(),
        "running_digest": pa.string(),
        "is_last": pa.bool_(),
        "intact": pa.bool_(),
    }
)


def write_pages(
    pages: DataFrame, location: str, chunk_bytes: int = CHUNK_BYTES, **options
) -> DataFrame:
    """Archive (page_id, url, html) `pages`, using the UTF-8 encoded html as the payload. See `write_records`.

    A null html becomes an empty payload, a null url becomes `about:blank`, and a null id is omitted from the header.
    Every row becomes a record, including duplicates. Other columns are ignored. Empty input produces no archive.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    record_id = _record_id("page_id", "url", "payload_digest")
    pages = pages.withColumns(
        {"record_id": record_id, "payload_bytes": F.length("payload").cast("bigint")}
    )

    exploded = pages.selectExpr(
        "*", f"explode(sequence(0, (payload_bytes - 1) div {chunk_bytes})) AS chunk_no"
    )
    chunks = exploded.withColumn(
        "data",
        F.expr(f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes})"),
    )
    return write_records(pages, chunks, location, **options)


def measure_payloads(chunks: DataFrame) -> DataFrame:
    """Compute each record's `payload_bytes` and `payload_digest` from its chunks, as `write_records` requires."""
    schema = pa.schema(
        {
            "record_id": pa.string(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
        }
    )

    def measure_record(record_id: str, rows: Iterator[dict]) -> tuple[str, int, str]:
        hasher, n_bytes = hashlib.sha256(), 0
        for data in _iter_payload(rows):
            hasher.update(data)
            n_bytes += len(data)
        return record_id, n_bytes, hasher.hexdigest()

    def measure_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = groupby(iter_rows(batches), itemgetter("record_id"))
        return rows_to_batches((measure_record(*record) for record in records), schema)

    partitioned = chunks.select("record_id", "chunk_no", "data").repartition(
        "record_id"
    )
    return partitioned.sortWithinPartitions("record_id", "chunk_no").mapInArrow(
        measure_partition, from_arrow_schema(schema)
    )


def write_records(
    records: DataFrame,
    chunks: DataFrame,
    location: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write `.warc.gz` files to the new or empty directory `location`; return `archive` and `n_records` per file.

    `records` has record_id, page_id, url, payload_bytes and payload_digest (hex SHA-256), and `chunks` has
    record_id, chunk_no and data. Identical payloads of at least `min_revisit_bytes` are deduplicated: the record
    with the smallest page id (nulls last, ties broken by record id) is the response, and the others are revisits.
    If rows share a record id, one keeps it; the others get new ids and rank last. The job fails if a response's
    chunks do not match its digest. An archive is published only when complete, and a retried task overwrites
    its own output.
    """
    spark = records.sparkSession
    if files.list_names(spark, location):
        raise FileExistsError(f"{location} already holds files.")
    output_dir = files.make_folder(spark, location)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, path = _resolve_uri(output_dir)
        temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
        name = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
            records = groupby(
                iter_rows(chain([first_batch], batches)), itemgetter("record_id")
            )
            n_records = sum(_write_record(sink, rows, date) for _, rows in records)
        file_system.move(temp_path, f"{path}/{name}")
        yield pa.record_batch(
            {"archive": [f"{output_dir}/{name}"], "n_records": [n_records]}
        )

    with scratch_scope() as persist_result:
        headers = records.select(
            "record_id",
            "page_id",
            text_or_empty("url").alias("url"),
            "payload_bytes",
            "payload_digest",
        )
        headers = materialize(
            headers.withColumn("serial", F.monotonically_increasing_id())
        )
        total_bytes = headers.agg(F.sum("payload_bytes")).first()[0] or 0
        n_archives = max(
            math.ceil(total_bytes / archive_bytes),
            spark.sparkContext.defaultParallelism,
        )
        headers, chunks = _reassign_duplicate_ids(
            headers, chunks.select("record_id", "chunk_no", "data"), min_revisit_bytes
        )

        # Headers have a null chunk_no and sort before their chunks, so payloads are shuffled only once.
        headers = _with_originals(headers, min_revisit_bytes).select(
            "record_id", F.struct("*").alias("header")
        )
        rows = union_all([headers, chunks]).repartition(n_archives, "record_id")
        rows = rows.sortWithinPartitions(F.hash("record_id"), "record_id", "chunk_no")
        return persist_result(
            rows.mapInArrow(write_archive, "archive string, n_records bigint")
        )


def read_chunks(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files at `location` into a chunk table, streaming one archive at a time.

    Each row has its record's archive, record_id, record_type, url, page_id and refers_to_record, and the
    columns of a `warc_format.Chunk`. Payloads exclude HTTP headers. A malformed or truncated archive
    fails the job; a digest mismatch is only reported in `intact`.
    """

    def iter_archive_rows(archive: str) -> Iterator[tuple]:
        file_system, path = _resolve_uri(archive)
        with io.BufferedReader(
            file_system.open_input_stream(path, compression="detect"), 1 << 16
        ) as source:
            for fields, *chunk in warc_format.read_chunks(source, chunk_bytes):
                names = [
                    "warc-record-id",
                    "warc-type",
                    "warc-target-uri",
                    "page-id",
                    "warc-refers-to",
                ]
                yield archive, *(
                    fields[name].strip("<>") if name in fields else None
                    for name in names
                ), *chunk

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            iter_archive_rows(row["archive"]) for row in iter_rows(batches)
        )
        return rows_to_batches(
            rows, _CHUNK_SCHEMA, max(1, min(1024, (1 << 24) // chunk_bytes))
        )

    listing = spark.read.load(location, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    archives = listing.select(F.col("_metadata.file_path").alias("archive"))
    chunks = archives.mapInArrow(read_archives, from_arrow_schema(_CHUNK_SCHEMA))
    return chunks.withColumn("page_id", F.col("page_id").try_cast("bigint"))


def read_records(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return one row per record, with `payload_bytes` and `payload_digest` computed from its chunks.

    A revisit inherits both from the record it references, and gets that record's page id as `refers_to`. These
    are null if the referenced record is not at `location`.
    """
    last_chunks = read_chunks(spark, location, chunk_bytes).where("is_last")
    payload = F.expr(
        "struct(running_bytes AS payload_bytes, running_digest AS payload_digest, intact)"
    )
    metadata_cols = ["archive", "record_id", "record_type", "url", "page_id"]
    records = materialize(
        last_chunks.select(*metadata_cols, "refers_to_record", payload.alias("payload"))
    )

    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    referenced_ids = (
        records.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    originals = (
        records.where(~is_revisit)
        .join(referenced_ids, "record_id")
        .groupBy(F.expr("record_id AS refers_to_record"))
    )
    originals = materialize(
        originals.agg(
            F.min("page_id").alias("refers_to"), F.min("payload").alias("payload")
        )
    )
    revisits = lookup(
        records.where(is_revisit).drop("payload"), originals, ["refers_to_record"]
    )
    return union_all([records.where(~is_revisit), revisits]).select(
        *metadata_cols, "refers_to", "payload.*"
    )


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme for S3, while Arrow expects s3.
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID from the values of `columns`."""
    digest = F.md5(F.to_json(F.struct(*columns)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _reassign_duplicate_ids(
    headers: DataFrame, chunks: DataFrame, min_revisit_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Assign new record ids to duplicate `headers`, flag them with `is_repeat`, and update `chunks` to match.

    The new ids spread a heavily duplicated record across all archives, and its chunks are deduplicated before
    the shuffle. A duplicate needs its own chunks only if its payload is too small for a revisit record.
    """
    is_small = (F.max("payload_bytes") < min_revisit_bytes).alias("is_small")
    id_stats = headers.groupBy("record_id").agg(
        F.min("serial").alias("first"), is_small, F.count("*").alias("n")
    )
    duplicate_ids = materialize(id_stats.where("n > 1").drop("n"))
    if duplicate_ids.isEmpty():
        return headers.withColumn("is_repeat", F.lit(False)).drop("serial"), chunks

    headers = lookup(headers, duplicate_ids, ["record_id"]).withColumn(
        "is_repeat", F.expr("(serial > first) IS TRUE")
    )
    unique_id = F.when(F.col("is_repeat"), _record_id("record_id", "serial")).otherwise(
        F.col("record_id")
    )
    deduped_chunks = materialize(
        lookup(chunks, duplicate_ids, ["record_id"], "inner").distinct()
    )
    small_payloads = (
        deduped_chunks.where("is_small")
        .groupBy("record_id")
        .agg(F.expr("collect_list(struct(chunk_no, data)) AS parts"))
    )
    small_duplicates = lookup(
        headers.where("is_repeat"), materialize(small_payloads), ["record_id"], "inner"
    )
    chunks = [
        lookup(chunks, duplicate_ids, ["record_id"], "left_anti"),
        deduped_chunks.select(chunks.columns),
        small_duplicates.select(unique_id.alias("record_id"), F.inline("parts")),
    ]
    return headers.withColumn("record_id", unique_id).drop(
        "serial", "first", "is_small"
    ), union_all(chunks)


def _with_originals(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the canonical record as `original` for each duplicated payload of at least `min_revisit_bytes`."""
    sort_key = F.struct(
        "is_repeat",
        F.col("page_id").isNull().alias("unnumbered"),
        "page_id",
        "record_id",
        "url",
    )
    by_digest = headers.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    originals = (
        by_digest.agg(F.min(sort_key).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return lookup(headers, materialize(originals), ["payload_digest"])


def _iter_payload(rows: Iterator[dict]) -> Iterator[bytes]:
    return (
        next(duplicates)["data"] or b""
        for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )


def _write_record(sink: pa.NativeFile, rows: Iterator[dict], date: str) -> bool:
    """Write a header row and its chunk rows as one record. Return False if the chunks have no header."""
    if (header := next(rows)["header"]) is None:
        return False
    original = header["original"]
    n_bytes = header["payload_bytes"]
    digest = header["payload_digest"]
    is_revisit = original is not None and original["record_id"] != header["record_id"]
    http_head = warc_format.HTTP_HEAD.format(n_bytes).encode()
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": f"<{header['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(header["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": header["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + (0 if is_revisit else n_bytes),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _as_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    payload = (
        ()
        if is_revisit
        else warc_format.verify_payload(_iter_payload(rows), n_bytes, digest)
    )
    warc_format.write_record(sink, fields, http_head, payload, GZIP_LEVEL)
    return True


def _as_uri(url: str) -> str:
    return quote(url, safe=_URI_PUNCTUATION) or "about:blank"
