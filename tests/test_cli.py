import pytest

from dimflow import Change, Warehouse
from dimflow.cli import main
from dimflow.plans.__main__ import main as run_query
from dimflow.plans.changes_sql import MAINTENANCE_RUN
from dimflow.plans.reports_sql import CONSOLIDATED_REPORT
from dimflow.sources.csv_export import read_export
from dimflow.streaming.inbox import LandingZone
from dimflow.tables import DIRECT_FACTS, FACTS
from tests.samples import SMALL_FEED
from tests.support import assert_matches_sql, make_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, *options):
        return main([name, "--store", str(tmp_path / "warehouse"), *map(str, options)])

    return run_command


def test_loads_csv_and_prints_report(run, tmp_path, capsys):
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in SMALL_FEED
    ]
    (tmp_path / "delivery.csv").write_text("\n".join(lines))
    assert run("install") == run("load-csv", "--csv", tmp_path / "delivery.csv") == 0
    assert run("delete", "--table", "dim_year", "--where", "year = 2000") == 0
    assert run("print-report", "--n", 1) == 0
    assert (
        capsys.readouterr().out.splitlines()[5]
        == "2001   Continente: America   14   14"
    )


def test_saves_maintains_and_exports_existing_tables(spark, run, awkward_dir, tmp_path):
    inputs = {
        "--requests": "delete_requests",
        "--facts": "direct_facts",
        "--feed": "arrival_feed",
    }
    assert run("save", "--tables", awkward_dir) == 0
    assert (
        run(
            "maintain",
            *[f"{flag}={awkward_dir}/{name}.parquet" for flag, name in inputs.items()],
        )
        == 0
    )
    assert run("export", "--out", tmp_path / "export") == 0
    total_df = read_export(spark, str(tmp_path / "export")).selectExpr(
        "sum(total) AS total"
    )
    assert_matches_sql(
        total_df,
        f"SELECT sum(total)::BIGINT AS total FROM ({MAINTENANCE_RUN})",
        awkward_dir,
    )


@pytest.mark.usefixtures("warehouse")
def test_rejected_statement_exits_with_error_message(run, capsys):
    assert run("move", "--where", "year = 2000", "--year", 2001) == 1
    assert (
        "Nothing was changed. DUPLICATE_KEY: country 1, year 2001"
        in capsys.readouterr().err
    )


def test_corrects_facts_and_members(spark, run, warehouse, tmp_path):
    renames = spark.sql(
        "SELECT 'dim_country' AS relation, 2 AS member_id, 'CHILE' AS name"
    )
    renames.write.parquet(str(tmp_path / "renames"))
    assert (
        run(
            "update",
            "--where",
            "country_id = 2",
            "--set",
            "year=year + 2",
            "sea = if(air = 2, 9, 0)",
        )
        == 0
    )
    assert (
        run("rename", "--members", tmp_path / "renames") == run("merge-variants") == 0
    )
    assert (1, 2002, 2, 9) in collect_sorted_rows(
        Warehouse(spark, warehouse.location).store.facts
    )


def test_missing_warehouse_is_not_treated_as_empty(run, capsys):
    assert run("audit") == 1
    assert "There is no warehouse" in capsys.readouterr().err


def test_audit_fails_only_for_corrupt_store(run, warehouse):
    assert run("audit") == 0
    warehouse.commit(Change.append({FACTS: warehouse.store.facts}))
    assert run("audit") == 1


def test_stream_ingests_landing_zone_files(spark, run, warehouse, tmp_path):
    LandingZone(spark, str(tmp_path / "inbox"), DIRECT_FACTS).deliver(
        make_df(spark, DIRECT_FACTS, [(1, 2, 2010, 3, 4)])
    )
    assert run("stream", "--kind", "facts", "--inbox", tmp_path / "inbox") == 0
    assert (2, 2010, 3, 4) in collect_sorted_rows(
        Warehouse(spark, warehouse.location).store.facts
    )


def test_runs_predefined_query_by_name(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    run_query(["consolidated_report", "--tables", awkward_dir, "--out", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), CONSOLIDATED_REPORT, awkward_dir
    )
