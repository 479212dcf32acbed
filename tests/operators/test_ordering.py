from random import Random

from pyspark.sql import functions as F

from tallyhouse.operators import ordering
from tests.compare import sort_rows, collect_rows
from tests.tables import make_df


def largest_slice_share(df, order_by):
    partitioned_df = ordering.sort_with_partition_index(df, order_by)
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(ordering.PARTITION_COL).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(0).sample(range(10_000), 500)
    df = make_df(spark, "value bigint", zip(values))
    numbered_df = ordering.with_global_row_number(
        df, [F.desc("value")], "position", start=7
    )
    expected = enumerate(sorted(values, reverse=True), start=7)
    assert collect_rows(numbered_df, "position", "value") == list(expected)


def test_surrogate_keys_are_dense_and_in_code_point_order(spark):
    names = ["b", "B", " b", "", "é", "ｚ", "🍋", "b"]
    df = make_df(spark, "name string", zip([*names, None]))
    keys_df = ordering.assign_surrogate_keys(df, "name", "id")
    assert collect_rows(keys_df, "id", "name") == list(enumerate(sorted(set(names))))


def test_running_sums_match_brute_force(spark):
    rng = Random(1)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [(rng.choice(keys), step, rng.randint(-5, 9)) for step in range(300)]
    df = make_df(spark, "key string, step bigint, amount bigint", rows)

    def sum_up_to(key, last_step):
        return sum(
            amount
            for row_key, step, amount in rows
            if row_key == key and step <= last_step
        )

    running_df = ordering.with_running_aggregates(
        df, ["key"], ["step"], balance=F.col("amount")
    )
    expected = [
        (key, step, sum_up_to(key, step), sum_up_to(key, len(rows)))
        for key, step, _ in rows
    ]
    assert collect_rows(
        running_df, "key", "step", "balance", "balance_total"
    ) == sort_rows(expected)


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(8000).withColumn("key", F.col("id") % 100 == 0)
    assert largest_slice_share(df, ["key", "id"]) < 0.4


def test_duplicate_rows_are_spread_across_partitions(spark):
    df = spark.range(0, 8000, 1, 16).select((F.col("id") % 100 == 0).alias("key"))
    assert largest_slice_share(df, ["key"]) < 0.45
