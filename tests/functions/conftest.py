"""Fixture for applying a column function to a list of values."""

import pytest
from pyspark.sql import functions as F

from tests.tables import make_df


@pytest.fixture
def apply(spark):
    """Return a helper that applies a function to a ``value`` column, preserving input order."""

    def evaluate(function, values, data_type="string"):
        input_df = make_df(spark, f"place bigint, value {data_type}", enumerate(values))
        results = input_df.select("place", function(F.col("value"))).collect()
        return [result for _, result in sorted(results)]

    return evaluate
