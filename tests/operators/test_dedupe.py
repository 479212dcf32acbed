import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import (
    descending,
    first_per_key,
    last_per_key,
    find_duplicate_rows,
)
from tests.compare import collect_rows
from tests.tables import make_df

MIN_ID = -(2**63)


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 1, 10, "oldest"),
        ("a", 2, MIN_ID, None),
        ("a", 2, 30, "tied"),
        ("b", 1, 40, "only"),
        (None, 1, 50, "no key"),
        (None, 1, 60, None),
    ]
    return make_df(spark, "key string, day bigint, id bigint, note string", rows)


def test_last_per_key_preserves_nulls_in_selected_row(versions):
    last_rows = collect_rows(last_per_key(versions, ["key"], ["id"]))
    assert last_rows == [
        (None, 1, 60, None),
        ("a", 2, 30, "tied"),
        ("b", 1, 40, "only"),
    ]


def test_breaks_ties_by_next_order_column(versions):
    latest_df = last_per_key(versions, ["key"], ["day", descending("id")])
    assert collect_rows(latest_df, "key", "id") == [
        (None, 50),
        ("a", MIN_ID),
        ("b", 40),
    ]


def test_aggregates_include_dropped_duplicates(versions):
    first_df = first_per_key(
        versions, ["key"], ["day", "id"], day=F.max("day"), rows=F.count("*")
    )
    assert collect_rows(first_df.filter("key = 'a'"), "note", "day", "rows") == [
        ("oldest", 2, 3)
    ]


def test_finds_all_rows_with_duplicate_key(versions):
    duplicates_df = find_duplicate_rows(versions, ["key", "day"], last_id=F.max("id"))
    assert collect_rows(duplicates_df, "id", "group_size", "last_id") == [
        (MIN_ID, 2, 30),
        (30, 2, 30),
    ]
