from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.sampling import sample_per_group
from tests.compare import collect_rows


@pytest.fixture
def population(spark):
    id_col = F.col("id")
    group_col = (
        F.when(id_col < 3, "small").when(id_col < 1003, "exact").otherwise("large")
    )
    return spark.range(51_003).withColumn("group", group_col)


def collect_sample(df, seed=0):
    return collect_rows(sample_per_group(df, ["group"], "id", 1000, seed))


def test_samples_requested_size_or_entire_group(population):
    sample = collect_sample(population)
    assert len(set(sample)) == len(sample)
    assert Counter(group for _, group in sample) == {
        "small": 3,
        "exact": 1000,
        "large": 1000,
    }


def test_sample_is_uniformly_distributed(population):
    decile_counts = Counter(
        (n - 1003) // 5000
        for n, group in collect_sample(population)
        if group == "large"
    )
    assert all(70 <= decile_counts[decile] <= 130 for decile in range(10))


def test_sample_depends_on_seed_but_not_partitioning(population):
    sample = collect_sample(population)
    assert collect_sample(population.repartition(7)) == sample
    assert collect_sample(population, seed=1) != sample
