import shutil
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.sources import batch_tables
from tallyhouse.sources.batch_tables import AppendTable, MergeTable
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import make_df

SCHEMA = "day date, visits bigint"
MONDAY = date(2023, 3, 6)
TUESDAY = date(2023, 3, 7)


@pytest.fixture
def visits(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


@pytest.fixture
def open_totals(spark, tmp_path):
    """Return a factory that reopens a MergeTable of daily visit totals, simulating a job restart."""

    def sum_visits_by_day(df):
        return df.groupBy("day").agg(F.sum("visits").alias("visits"))

    return lambda: MergeTable(spark, str(tmp_path), SCHEMA, sum_visits_by_day)


def test_append_resolves_columns_by_name_and_is_idempotent(spark, tmp_path, visits):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert (table.last_batch(), collect_rows(table.read())) == (None, [])
    table.append(-1, visits((MONDAY, 1)))
    table.append(10, make_df(spark, "extra string, VISITS bigint", [("x", 2)]))
    table.append(10, visits((TUESDAY, 99)))
    assert (table.last_batch(), collect_rows(table.read())) == (
        10,
        [(None, 2), (MONDAY, 1)],
    )
    assert (
        collect_rows(table.read(before=10))
        == collect_rows(table.read_batches([-1]))
        == [(MONDAY, 1)]
    )


def test_merge_is_idempotent(open_totals, visits):
    for batch_id in (1, 2, 2, 1):
        open_totals().merge(batch_id, visits((MONDAY, 5)))
    assert collect_rows(open_totals().read()) == [(MONDAY, 10)]


def test_merge_rejects_out_of_order_batch(open_totals, visits):
    open_totals().merge(5, visits((MONDAY, 1)))
    with pytest.raises(ValueError, match="batch 4 is older than batch 5"):
        open_totals().merge(4, visits((MONDAY, 1)))


def test_merge_writes_only_batch_delta(open_totals, visits):
    table = open_totals()
    table.merge(1, visits((MONDAY, 1), (TUESDAY, 1)))
    table.merge(2, visits((TUESDAY, 1), (TUESDAY, 1)))
    table.merge(3, visits())
    assert read_parquet_rows(table.batches()[2]) == [(TUESDAY, 2)]
    assert collect_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
    assert collect_rows(table.read(before=2)) == [(MONDAY, 1), (TUESDAY, 1)]


def test_failed_write_leaves_table_unchanged(open_totals, visits):
    open_totals().merge(1, visits((MONDAY, 1)))
    failing_table = open_totals()
    failing_table.combine = lambda df: df.withColumn(
        "visits", F.raise_error("lost").cast("long")
    )
    with pytest.raises(PySparkException, match="lost"):
        failing_table.merge(2, visits((MONDAY, 2)))
    assert (open_totals().last_batch(), collect_rows(open_totals().read())) == (
        1,
        [(MONDAY, 1)],
    )

    open_totals().merge(2, visits((MONDAY, 2)))
    assert collect_rows(open_totals().read()) == [(MONDAY, 3)]


def test_compaction_allows_deleting_superseded_folders(
    open_totals, visits, monkeypatch
):
    monkeypatch.setattr(batch_tables, "FOLDERS_PER_LEVEL", 3)
    for batch_id in range(1, 11):
        open_totals().merge(batch_id, visits((MONDAY, 1)))
        for folder in open_totals().superseded_folders():
            shutil.rmtree(folder)
        if batch_id % 3 == 0:
            assert collect_rows(open_totals().read(before=batch_id)) == [
                (MONDAY, batch_id - 1)
            ]
    assert list(open_totals().batches()) == [9, 10]
    assert collect_rows(open_totals().read()) == [(MONDAY, 10)]
