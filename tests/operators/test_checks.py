import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import leading_integer
from tallyhouse.operators import checks
from tests.compare import collect_rows
from tests.tables import make_df


@pytest.fixture
def items(spark):
    rows = [
        (1, "3", 0.0),
        (1, "", -0.0),
        (2, "x", math.nan),
        (None, None, 1.0),
        (None, "3", None),
    ]
    return make_df(spark, "id bigint, amount string, price double", rows)


def test_nan_counts_as_missing_but_empty_string_does_not(items):
    assert collect_rows(checks.drop_incomplete_rows(items), "amount") == [("",), ("3",)]


def test_counts_unparseable_and_missing_values_separately(items):
    counts_df = checks.missing_value_counts(
        items, {"amount": leading_integer(F.col("amount"))}
    )
    assert collect_rows(counts_df) == [
        ("amount", 5, 1, 2),
        ("id", 5, 2, 0),
        ("price", 5, 2, 0),
    ]


def test_duplicate_and_orphan_checks_ignore_null_keys(spark, items):
    parents_df = make_df(spark, "id bigint", [(2,), (2,), (None,)])
    assert collect_rows(checks.find_duplicate_keys(items, ["id"])) == [(1, 2)]
    assert collect_rows(checks.find_orphan_keys(items, parents_df, "id")) == [("1", 2)]


def test_constraint_violation_reports_table_and_cause(items):
    with pytest.raises(
        checks.ConstraintViolation, match="items has missing values.*'price': 2"
    ):
        checks.checked(items, "items")
    with pytest.raises(checks.ConstraintViolation, match="items repeats.*'id': 1"):
        checks.checked(checks.drop_incomplete_rows(items), "items", ["id"])


def test_valid_rows_pass_constraint_checks(items):
    valid_df = checks.drop_incomplete_rows(items)
    assert collect_rows(
        checks.checked(valid_df, "items", ["id", "amount"])
    ) == collect_rows(valid_df)


def test_funnel_stages_filter_cumulatively(spark):
    id_col = F.col("id")
    rules = {"all": F.lit(True), "even": id_col % 2 == 0, "small": id_col < 5}
    funnel_df = checks.summarize_funnel(
        spark.range(10).select(*checks.cumulative_pass_flags(rules))
    )
    assert collect_rows(funnel_df) == [
        (0, "all", 10, 0),
        (1, "even", 5, 5),
        (2, "small", 3, 2),
    ]


def test_profile_counts_signed_zeros_as_one_distinct_value(items):
    assert collect_rows(checks.profile(items)) == [
        ("amount", 2, "string", 5, 1, 3),
        ("id", 1, "bigint", 5, 2, 2),
        ("price", 3, "double", 5, 2, 2),
    ]
