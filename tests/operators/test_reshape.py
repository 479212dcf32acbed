from tallyhouse.operators.reshape import (
    empty_table,
    union_with_label,
    repartition_small_scan,
)
from tests.compare import collect_rows
from tests.tables import make_df


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(spark):
    dfs_by_label = {
        "old": make_df(spark, "id bigint", [(1,), (1,)]),
        "new": make_df(spark, "note string, id bigint", [("x", 2)]),
        "none": empty_table(spark, "id bigint"),
    }
    assert collect_rows(union_with_label("part", dfs_by_label)) == [
        ("new", 2, "x"),
        ("old", 1, None),
        ("old", 1, None),
    ]


def test_repartitions_only_scans_with_fewer_partitions_than_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, 2 * num_cores)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == num_cores
    )
