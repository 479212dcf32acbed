from random import Random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators import distributions
from tallyhouse.operators.quantiles import quantile, value_ranks
from tests.compare import collect_rows
from tests.tables import make_df

SKEWED_VALUES = Random(0).choices([*range(-20, 60), *[7] * 40, 1000], k=333)


@pytest.fixture
def column_of(spark):
    """Return a factory for a DataFrame whose column ``x`` holds the given integers plus a null."""
    return lambda values: make_df(spark, "x bigint", zip([*values, None]))


def test_value_counts_rank_by_frequency_then_value(column_of):
    counts_df = distributions.value_counts(
        column_of([3, 1, 3, 2, 2, None]), "x", "rows"
    )
    assert collect_rows(counts_df, "position", "x", "rows") == [
        (1, 2, 2),
        (2, 3, 2),
        (3, 1, 1),
    ]


@pytest.mark.parametrize(
    "values", [[1, 2, 3, 10], [5], [], [10**12, 10**12 + 1], SKEWED_VALUES]
)
def test_describe_matches_pandas(column_of, values):
    expected = (
        pd.Series(values, dtype=float).describe().replace({np.nan: None}).to_dict()
    )
    assert dict(
        distributions.describe(column_of(values), "x").collect()
    ) == pytest.approx(expected)


def test_quantiles_of_skewed_groups_match_numpy(spark):
    groups = {"hot": SKEWED_VALUES, "pair": [1, 4], "single": [9], None: [2, 2, 8]}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    probabilities = [0.0, 0.25, 0.5, 0.95, 1.0]
    ranks_df = value_ranks(
        make_df(spark, "key string, x bigint", [*rows, ("void", None)]), ["key"], "x"
    )
    actual = (
        ranks_df.groupBy("key")
        .agg(*(quantile("x", p) for p in probabilities))
        .collect()
    )
    expected = {
        key: pytest.approx(np.quantile(values, probabilities))
        for key, values in groups.items()
    }
    assert {key: values for key, *values in actual} == {
        **expected,
        "void": [None] * len(probabilities),
    }


@pytest.mark.parametrize(
    ("values", "counts"),
    [
        ([0, 49, 50, 160], [2, 1, 0, 1]),
        ([10, 60, 100], [1, 1, 1]),
        ([30, -1], [1]),
        ([-7], []),
    ],
)
def test_fixed_width_bins_span_zero_to_max_value(column_of, values, counts):
    bins_df = distributions.fixed_width_counts(column_of(values), "x", 50)
    expected = [(50 * i, count) for i, count in enumerate(counts)]
    assert collect_rows(bins_df, "range_start", "count") == expected


@pytest.mark.parametrize(
    ("values", "bins"),
    [([0, 1, 4], 4), ([3, 3], 7), ([3], 24), (range(24), 24), (SKEWED_VALUES, 48)],
)
def test_histograms_match_numpy(column_of, values, bins):
    counts, edges = np.histogram(values, bins)
    histogram_df = distributions.equal_width_histograms(column_of(values), {"x": bins})
    actual = np.array(
        collect_rows(histogram_df, "bin_no", "lower_edge", "upper_edge", "count")
    )
    assert actual == pytest.approx(
        np.column_stack([range(bins), edges[:-1], edges[1:], counts])
    )


def test_chunk_ranges_match_sorted_list_chunks(column_of):
    sorted_values = sorted(SKEWED_VALUES)
    chunks = [
        sorted_values[start : start + 50] for start in range(0, len(sorted_values), 50)
    ]
    expected = [(i, len(chunk), chunk[0], chunk[-1]) for i, chunk in enumerate(chunks)]
    assert (
        collect_rows(distributions.chunk_ranges(column_of(SKEWED_VALUES), "x", 50))
        == expected
    )
