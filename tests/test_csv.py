import csv
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dimflow.operators.parsing import parse_lines
from dimflow.sources.csv_export import read_export, write_export
from dimflow.sources.inputs import read_lines
from dimflow.tables import FEED_LINES, FLAT_ROW_TYPES, FLAT_VIEW
from tests.samples import EDGE_CASE_LINES, EDGE_CASE_NAMES, INT_MAX
from tests.support import make_df, collect_sorted_rows, session_settings

NAMES = st.text(
    st.sampled_from(',"\\ \t#;\x00') | st.characters(codec="utf-8"), max_size=6
)
NUMBERS = st.integers(-INT_MAX - 1, INT_MAX)

fast_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def parse(spark, lines):
    lines_df = make_df(
        spark, FEED_LINES, [(i, "a.csv", line) for i, line in enumerate(lines)]
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            parse_lines(lines_df), "line_id", "status", *FLAT_ROW_TYPES
        )
    ]


def test_parses_only_well_formed_lines(spark):
    parsed = parse(spark, EDGE_CASE_LINES)
    assert [row[0] for row in parsed[:-3]] == ["skipped", "malformed", "skipped"] + [
        "malformed"
    ] * 13
    assert all(row[1:] == (None,) * 7 for row in parsed[:-2])
    assert parsed[-2:] == [
        ("parsed", "", 3, 1, 0, '"', 'a,"b"', 2000),
        ("parsed", "a\\", -INT_MAX - 1, 1, 2, " ", "\\", 1999),
    ]


def test_parses_long_field_without_truncation(spark):
    # Both lines are synthetic; the second is truncated inside its quoted field.
    line = '"' + 'a"",' * 100_000 + '",1,1,0,r,c,2000'
    assert parse(spark, [line, line[:-15]]) == [
        ("parsed", 'a",' * 100_000, 1, 1, 0, "r", "c", 2000),
        ("malformed", *[None] * 7),
    ]


@fast_settings
@given(
    st.lists(
        st.tuples(
            *[
                st.none() | strategy
                for strategy in (NAMES, *[NUMBERS] * 3, NAMES, NAMES, NUMBERS)
            ]
        ),
        min_size=30,
    )
)
def test_rows_round_trip_through_quoting_and_parsing(spark, rows):
    def quote_field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"'

    assert parse(spark, [",".join(map(quote_field, row)) for row in rows]) == [
        ("parsed", *row) for row in rows
    ]


def test_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    files = {
        name: [f"{name} {i}" for i in range(n_lines)]
        for name, n_lines in [("a", 40), ("b", 400), ("c", 3)]
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        numbered_lines = collect_sorted_rows(
            read_lines(spark, str(tmp_path)), "line_id", "line_text"
        )
    assert numbered_lines == list(enumerate(files["a"] + files["b"] + files["c"], 1))


@fast_settings
@given(st.lists(st.tuples(NAMES, NAMES, NAMES), min_size=30))
def test_names_round_trip_through_export(spark, tmp_path, names):
    edge_cases = [
        *EDGE_CASE_NAMES,
        '""',
        "\r",
        "\N{BYTE ORDER MARK}a",
        "null",
        "\\N",
        '\\"',
    ]
    rows = [
        (a, 2 * INT_MAX, INT_MAX, INT_MAX, b, c, 2000)
        for a, b, c in [*names, *zip(edge_cases, edge_cases, edge_cases)]
    ]
    write_export(make_df(spark, FLAT_VIEW, rows), str(tmp_path))
    assert collect_sorted_rows(read_export(spark, str(tmp_path))) == sorted(rows)


def test_export_writes_standard_csv_partitioned_by_year(spark, tmp_path):
    rows = [
        (name, 3, 1, 2, "r", "c", year)
        for name in EDGE_CASE_NAMES
        for year in (2000, 2001)
    ]
    export_dir = Path(write_export(make_df(spark, FLAT_VIEW, rows), str(tmp_path)))
    (path,) = export_dir.glob("*=2001/*.csv")
    with path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == FLAT_VIEW.columns
    assert sorted(records) == sorted(
        list(map(str, row)) for row in rows if row[-1] == 2001
    )


def test_second_export_replaces_previous_files(spark, tmp_path):
    for year in (2000, 2001):
        write_export(
            make_df(spark, FLAT_VIEW, [("a", 3, 1, 2, "r", "c", year)]), str(tmp_path)
        )
    assert collect_sorted_rows(
        spark.read.csv(str(tmp_path), header=True, recursiveFileLookup=True), "year"
    ) == [("2001",)]
