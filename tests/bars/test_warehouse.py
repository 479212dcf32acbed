import gzip
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.checks import ConstraintViolation
from tallyhouse.plans import bars
from tallyhouse.plans.bars.usage import read_bar_report
from tallyhouse.plans.bars.warehouse import TABLES, open_warehouse
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import parse_datetime, till_row, write_bar_inputs, write_inputs

DAY = date(2023, 3, 1)
EVENING = parse_datetime("2023-03-01 20:00")

TILL_ROWS = [
    till_row(0, price=None),
    till_row(1, price=6.0),
    till_row(2, "mule", price=8.0),
    till_row(3, "Mead"),
    till_row(4, drink=None),
    till_row(5, "Stout", sold="soon"),
    till_row(0, bar_id=2),
    till_row(0, bar_id=2),
    till_row(0, bar_id=9),
]
# Surrogate keys: Fizz 0, Mead 1 and mule 2 for drinks; copper mug 0 and flute 1 for glasses.
EXPECTED_WAREHOUSE = {
    "glasses_dim": [(0, "copper mug"), (1, "flute")],
    "drinks_dim": [(0, "Fizz", 1), (2, "mule", 0)],
    "bar_dim": [(1, "london"), (2, "budapest")],
    "prices": [(0, 1, 6.0), (0, 2, 5.0), (0, 9, 5.0), (1, 1, 5.0), (2, 1, 8.0)],
    "sales": [
        (EVENING, *ids)
        for ids in [(0, 1), (0, 1), (0, 2), (0, 2), (0, 9), (1, 1), (2, 1)]
    ],
    "stock": [(1, 0, 34), (1, 1, 2), (2, 1, 1)],
}
EXPECTED_REPORT = [
    (DAY, 1, "copper mug", "london", 34, 1, False),
    (DAY, 1, "flute", "london", 2, 2, False),
    (DAY, 2, "flute", "budapest", 1, 2, True),
]


@pytest.fixture
def data_dir(tmp_path):
    return write_bar_inputs(tmp_path, TILL_ROWS)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    bars.build_warehouse(
        spark, write_bar_inputs(base_dir, TILL_ROWS), str(base_dir / "out")
    )
    return base_dir / "out"


def read_warehouse_tables(warehouse_dir):
    return {name: read_parquet_rows(warehouse_dir / name) for name in TABLES}


def test_build_writes_six_tables_and_report(built):
    assert read_warehouse_tables(built) == EXPECTED_WAREHOUSE
    assert read_parquet_rows(built / "daily_usage") == EXPECTED_REPORT


def test_sales_are_written_sorted_by_bar_id(spark, tmp_path, out):
    unsorted_rows = [till_row(0, bar_id=bar_id) for bar_id in (2, 9, 1, 2, 1)]
    bars.build_warehouse(spark, write_bar_inputs(tmp_path, unsorted_rows), str(out))
    assert pq.read_table(out / "sales")["bar_id"].to_pylist() == [1, 1, 2, 2, 9]


def test_orphans_are_reported_and_invalid_rows_quarantined(built):
    assert read_parquet_rows(built / "orphans") == [
        ("prices.bar_id", "9", 1),
        ("prices.drink_id", "1", 1),
        ("sales.bar_id", "9", 1),
        ("sales.drink_id", "1", 1),
    ]
    quarantined = read_parquet_rows(
        built / "quarantined_till_rows", "source_row", "reason"
    )
    assert quarantined == [(4, "no_drink"), (5, "bad_time")]


def test_warehouse_reopens_after_being_dropped_from_catalog(spark, built):
    spark.sql(f"DROP DATABASE {open_warehouse(spark, str(built)).name} CASCADE")
    sql = "SELECT drink_name, count(*) FROM sales JOIN drinks_dim USING (drink_id) GROUP BY ALL"
    assert collect_rows(open_warehouse(spark, str(built)).query(sql)) == [
        ("Fizz", 5),
        ("mule", 1),
    ]


@pytest.mark.parametrize(
    ("sites", "complaint"),
    [
        ([(1, None, "tab")], "missing values"),
        ([(1, "a", "tab"), (1, "b", "tab")], "primary key"),
    ],
)
def test_constraint_violation_leaves_all_tables_unchanged(
    spark, built, tmp_path, sites, complaint
):
    invalid_data_dir = write_bar_inputs(tmp_path, TILL_ROWS[3:], bar_sites=sites)
    warehouse_dir = shutil.copytree(built, tmp_path / "warehouse")
    with pytest.raises(ConstraintViolation, match=f"bar_dim.*{complaint}"):
        bars.build_warehouse(spark, invalid_data_dir, str(warehouse_dir))
    assert read_warehouse_tables(warehouse_dir) == EXPECTED_WAREHOUSE


def test_report_script_runs_on_existing_warehouse_without_inputs(spark, built, out):
    report_df = bars.run_report_script(spark, str(shutil.copytree(built, out)))
    assert collect_rows(report_df.drop("table_name")) == [
        row[:-1] for row in EXPECTED_REPORT
    ]


def test_report_script_rerun_overwrites_previous_output(spark, tmp_path, out):
    data_dir = write_bar_inputs(tmp_path, [till_row(0, sold="2020-01-01 00:00:00")])
    bars.run_report_script(spark, data_dir, str(out))
    write_inputs(tmp_path, till_rows=TILL_ROWS)
    report_df = bars.run_report_script(spark, data_dir, str(out))
    assert read_warehouse_tables(out) == EXPECTED_WAREHOUSE
    assert collect_rows(report_df, "table_name", "glass_name", "glass_count") == [
        ("overStockBudapest", "flute", 2),
        ("overStockLondon", "copper mug", 1),
        ("overStockLondon", "flute", 2),
    ]


def test_warehouse_and_reports_build_from_raw_files_only(spark, tmp_path, out):
    file_contents = {
        "bar_sites.csv": "bar_id,bar_name,layout\n1,london,tab\n2,budapest,comma_mdy\n",
        "glass_inventory.csv": "glass_type,stock,bar\nflute,1,london\nflute,3 pcs,budapest\n",
        "drink_catalog.csv": "catalog_order,drink_name,glass_name\n1,Fizz,Flute\n",
        "feed_files.csv": "file_id,file_name,bar_id,layout\n1,a.gz,1,tab\n2,b.gz,2,comma_mdy\n",
        "feeds/a.gz": "0\t2023-03-01 20:00:00\tFizz\t5.5\n1\t2023-03-01 21:00:00\tFizz\t6\ncut\n",
        "feeds/b.gz": ",when,what,cost\n0,03-01-2023 20:00,Fizz,4\n",
        "feeds/unlisted.gz": "0\t2023-03-01 20:00:00\tFizz\t1\n",
    }
    (tmp_path / "feeds").mkdir()
    for name, text in file_contents.items():
        compress = gzip.compress if name.endswith(".gz") else bytes
        (tmp_path / name).write_bytes(compress(text.encode()))

    summary_df = bars.build_warehouse(spark, str(tmp_path), str(out))
    actual = collect_rows(summary_df, "bar_name", "price", "stock", "sale_count")
    assert actual == [("budapest", 4.0, 3, 1), ("london", 5.5, 1, 2)]
    reasons = read_parquet_rows(out / "quarantined_feed_lines", "reason")
    assert reasons == [("field_count",), ("unknown_layout",)]
    transfers_df = bars.glass_transfer_plan(spark, str(tmp_path))
    assert collect_rows(transfers_df, "bar_id", "to_send", "to_receive") == [
        (1, 0, 1),
        (2, 1, 0),
    ]


def test_reads_report_for_single_bar(spark, data_dir, out):
    assert (
        collect_rows(bars.daily_usage_vs_stock(spark, data_dir, str(out)))
        == EXPECTED_REPORT
    )
    assert (
        collect_rows(read_bar_report(spark, str(out), bar_id=2)) == EXPECTED_REPORT[2:]
    )


def test_every_till_row_is_loaded_or_quarantined(spark, data_dir, out):
    sales_df = bars.sales_fact(spark, data_dir, str(out))
    assert (
        sales_df.count() == len(read_parquet_rows(out / "sales")) == len(TILL_ROWS) - 2
    )
    quarantined = [row[:-1] for row in read_parquet_rows(out / "quarantined_till_rows")]
    assert quarantined == TILL_ROWS[4:6]


def test_drinks_with_unknown_glass_leave_id_gaps_and_are_reported(spark, data_dir, out):
    assert (
        collect_rows(bars.drink_dimension(spark, data_dir, str(out)))
        == EXPECTED_WAREHOUSE["drinks_dim"]
    )
    assert read_parquet_rows(out / "drinks_without_glass") == [(1, "Mead", "horn")]


def test_inventory_rows_are_quarantined_with_first_failed_check(spark, tmp_path, out):
    rejected = [
        (None, "few", "london", "no_glass"),
        ("flute", "3", "London", "unknown_bar"),
        ("flute", "about 5", "london", "no_number"),
    ]
    inventory = [("flute", "007", "london"), ("flute", "2", "london")]
    inventory += [row[:-1] for row in rejected]
    same_name_sites = [(1, "london", "tab"), (2, "london", "tab")]
    data_dir = write_bar_inputs(
        tmp_path, [], glass_inventory=inventory, bar_sites=same_name_sites
    )
    assert collect_rows(bars.stock_fact(spark, data_dir, str(out))) == [
        (1, 0, 7, 2),
        (2, 0, 7, 2),
    ]
    assert read_parquet_rows(out / "quarantined_inventory") == rejected


def test_malformed_csv_lines_are_quarantined(spark, tmp_path, out):
    bad_till_line = "1,1,2023-03-01 20:00:00,Fizz,n/a,2023-03-02"
    bad_inventory_line = "mug,1,200,london"
    file_contents = {
        "till_rows": "bar_id,source_row,sale_time,drink,price,received_at\n"
        f"1,0,2023-03-01 20:00:00,Fizz,5,2023-03-02\n{bad_till_line}\n",
        "glass_inventory": f"glass_type,stock,bar\n{bad_inventory_line}\nflute,2,london\n",
        "bar_sites": "bar_id,bar_name,layout\n1,london,tab\n",
        "drink_catalog": "catalog_order,drink_name,glass_name\n1,Fizz,Flute\n",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    summary_df = bars.build_warehouse(spark, str(tmp_path), str(out))
    assert collect_rows(summary_df, "drink_name", "stock", "sale_count") == [
        ("Fizz", 2, 1)
    ]
    assert read_parquet_rows(out / "quarantined_till_rows_csv") == [(bad_till_line,)]
    assert read_parquet_rows(out / "quarantined_glass_inventory_csv") == [
        (bad_inventory_line,)
    ]
