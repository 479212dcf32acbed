import gzip

import pytest

from tallyhouse.plans import bars
from tallyhouse.sources.database import Database
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import till_row, write_bar_inputs, write_inputs

EXISTING_SALES = [till_row(0), till_row(1, "Mead", price=None)]
# The last line of the first file is intentionally truncated.
FEEDS = {
    "m.gz": [(2, "Fizz", 9), (3, "Mead", 7), (4, "Mead", 8), (5, "mule", 3), "cut"],
    "a.gz": [(6, "Fizz", 9), (7, "Ginger", 4)],
}
# Columns: drink_id, previous_count, sale_count, price.
EXPECTED_AFTER_APPEND = [(0, 1, 3, 5.0), (1, 1, 3, 7.0), (2, 0, 1, 3.0), (3, 0, 1, 4.0)]


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a gzipped feed file for bar 1 and returns the data folder."""
    feed_files = [(file_id, name, 1, "tab") for file_id, name in enumerate(FEEDS)]
    write_bar_inputs(tmp_path, EXISTING_SALES, feed_files=feed_files)
    (tmp_path / "feeds").mkdir()

    def format_line(sale):
        return (
            sale if isinstance(sale, str) else "%d\t2023-03-01 20:00:00\t%s\t%d" % sale
        )

    def write_feed(name):
        text = "\n".join(map(format_line, FEEDS[name]))
        (tmp_path / "feeds" / name).write_bytes(gzip.compress(text.encode()))
        return str(tmp_path)

    return write_feed


def append(spark, data_dir, output_dir):
    result = bars.append_feeds_to_warehouse(spark, data_dir, str(output_dir))
    return collect_rows(result, "drink_id", "previous_count", "sale_count", "price")


def test_append_is_idempotent_after_failure_and_matches_full_rebuild(
    spark, tmp_path, out, deliver, monkeypatch
):
    original_adopt_files = Database.adopt_files

    def fail_on_sales_table(database, table, folder):
        if table == "sales":
            raise RuntimeError("stopped for the test")
        original_adopt_files(database, table, folder)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Database, "adopt_files", fail_on_sales_table)
        append(spark, deliver("m.gz"), out)
    spark.sql(f"DROP DATABASE {Database(spark, str(out)).name} CASCADE")
    assert (
        append(spark, deliver("a.gz"), out)
        == append(spark, str(tmp_path), out)
        == EXPECTED_AFTER_APPEND
    )
    assert read_parquet_rows(out / "drinks_dim") == [
        (0, "Fizz", 1),
        (2, "mule", 0),
        (3, "Ginger", 0),
    ]
    quarantine_dirs = out.glob("appends/*/deliveries/*/quarantined_feed_lines")
    assert [
        row for folder in quarantine_dirs for row in read_parquet_rows(folder, "line")
    ] == [("cut",)]

    new_sales = [
        till_row(*sale[:2])
        for sales in FEEDS.values()
        for sale in sales
        if sale != "cut"
    ]
    write_inputs(tmp_path, till_rows=EXISTING_SALES + new_sales)
    bars.build_warehouse(spark, str(tmp_path), str(tmp_path / "rebuilt"))
    assert read_parquet_rows(out / "daily_usage") == read_parquet_rows(
        tmp_path / "rebuilt" / "daily_usage"
    )


def test_append_skips_files_loaded_by_initial_build(spark, tmp_path, out, deliver):
    (tmp_path / "till_rows.parquet").unlink()
    bars.build_warehouse(spark, deliver("m.gz"), str(out))
    assert append(spark, deliver("a.gz"), out) == [(0, 1, 2, 9.0), (3, 0, 1, 4.0)]
