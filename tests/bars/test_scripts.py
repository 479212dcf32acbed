import subprocess
import sys
from pathlib import Path

import pytest

from tallyhouse.plans import bars
from tallyhouse.sources.database import Database
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import till_row, write_bar_inputs

SECOND_APP_SCRIPT = """
import sys
from tallyhouse.cli import main

common = [sys.argv[1], "--master", "local[2]", "--conf", "spark.sql.shuffle.partitions=2"]
main(["run_analyst_sql", *common, "--query", "SELECT glass_name, glass_count FROM overStockLondon"])
main(["run_report_script", *common])
"""


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("scripts")
    data_dir = write_bar_inputs(
        base_dir, [till_row(0), till_row(1), till_row(0, bar_id=2)]
    )
    bars.build_warehouse(spark, data_dir, str(base_dir / "warehouse"))
    return base_dir / "warehouse"


def test_second_application_queries_and_overwrites_script_tables(spark, warehouse):
    bars.run_report_script(spark, str(warehouse))
    (first_file,) = warehouse.rglob("overstocklondon/*.parquet")
    command = [sys.executable, "-c", SECOND_APP_SCRIPT, str(warehouse)]
    stdout = subprocess.check_output(
        command, cwd=Path(__file__).parents[2], text=True, timeout=300
    )
    assert "|flute|2|" in stdout.replace(" ", "")
    (second_file,) = warehouse.rglob("overstocklondon/*.parquet")
    assert second_file != first_file and read_parquet_rows(
        second_file, "glass_count"
    ) == [(2,)]


def test_analyst_script_writes_only_to_output_dir(spark, warehouse, tmp_path, out):
    script = tmp_path / "own.sql"
    script.write_text("""
        DROP TABLE IF EXISTS busy;
        CREATE TABLE busy AS SELECT bar_id, count(*) AS n FROM sales GROUP BY ALL;
        SELECT max(n) FROM busy -- no semicolon ends this
    """)
    paths_before = set(warehouse.rglob("*"))
    for _ in range(2):
        assert collect_rows(
            bars.run_analyst_sql(spark, str(warehouse), str(out), str(script))
        ) == [(2,)]
    assert read_parquet_rows(out / "script_tables" / "busy") == [(1, 2), (2, 1)]
    assert read_parquet_rows(out / "query_result") == [(2,)]
    assert set(warehouse.rglob("*")) == paths_before


def test_single_statement_creates_persistent_table(spark, warehouse, tmp_path, out):
    create_sql = "CREATE TABLE sites AS SELECT bar_name FROM bar_dim"
    bars.run_analyst_sql(spark, str(warehouse), str(out), query=create_sql)
    reopened_db = Database(spark, str(tmp_path / "elsewhere"), str(out))
    assert collect_rows(reopened_db.table("sites")) == [("budapest",), ("london",)]


def test_restored_table_preserves_format_and_partitions(spark, tmp_path, out):
    Database(spark, str(tmp_path / "one"), str(out)).run_script(
        "CREATE TABLE notes USING csv PARTITIONED BY (day) AS SELECT 7L AS n, 'mon' AS day;"
    )
    (out / "script_tables" / "half_made" / "_temporary").mkdir(parents=True)
    reopened_db = Database(spark, str(tmp_path / "another"), str(out))
    assert collect_rows(reopened_db.table("notes")) == [(7, "mon")]
    reopened_db.run_script(
        "DROP TABLE half_made; CREATE TABLE half_made AS SELECT n FROM notes;"
    )
    assert collect_rows(reopened_db.table("half_made")) == [(7,)]
