"""Check the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tallyhouse.plans import bars, credit, trips
from tallyhouse.plans.bars.usage import daily_usage, read_glass_sales
from tallyhouse.plans.trips.cleaning import read_clean_trips


@pytest.fixture
def plan_of(spark, small_sample, configure, capsys):
    """Return a helper that captures the physical plan of ``job(spark, data_dir)``."""
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(job):
        job(spark, small_sample).explain()
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


def test_sales_are_partially_aggregated_before_single_shuffle(plan_of):
    plan = plan_of(lambda *args: daily_usage(read_glass_sales(*args)))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "partial_count" in before_shuffle
    assert get_scanned_columns(plan) == {"bar_id", "sale_time", "drink"}


def test_sale_timestamp_is_parsed_only_once(plan_of):
    assert plan_of(read_glass_sales).count("as timestamp_ntz)") == 1


def test_cleaning_uses_single_hash_aggregate_and_pushes_down_city_bounds(plan_of):
    plan = plan_of(read_clean_trips)
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan
    assert "GreaterThanOrEqual(pickup_latitude,40.49)" in plan


@pytest.mark.parametrize("job", [bars.first_prices, credit.latest_report_per_account])
def test_skewed_keys_are_partially_aggregated_in_jvm_before_shuffle(plan_of, job):
    plan = plan_of(job)
    assert re.search("partial_m(in|ax)_by", plan)
    assert not re.search("Window|Python|Arrow", plan)


@pytest.mark.parametrize("job", [bars.catalog_search, bars.suggest_name_fixes])
def test_text_matching_uses_equi_joins(plan_of, job):
    assert not re.search("NestedLoop|Cartesian", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [credit.score_chunk_ranges, trips.sort_trips_by_pickup, trips.trips_in_progress],
)
def test_only_per_slice_aggregates_are_shuffled_to_single_partition(plan_of, job):
    exchange_children = re.findall(r"Exchange SinglePartition.*\n(.*)", plan_of(job))
    assert all(
        re.search(r"HashAggregate\(keys=\[_slice#\d+\]", child)
        for child in exchange_children
    )
