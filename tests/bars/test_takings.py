"""Test that daily takings are the same with and without pre-aggregating a bar's sales."""

import math
from datetime import date

import pytest

from tallyhouse.operators.joins import BROADCAST_SETTING
from tallyhouse.plans.bars import daily_takings_vs_list_price, prices
from tallyhouse.scratch import checkpoint
from tests.compare import collect_rows
from tests.tables import till_row, write_inputs

FIRST, SECOND = date(2023, 3, 1), date(2023, 3, 2)

# Synthetic rows. The list price of Fizz is 6.0, which is first in file order but not by sale time.
EDGE_CASE_ROWS = [
    till_row(0, price=1.0, sold="soon"),
    till_row(1, price=math.nan),
    till_row(2, price=7.0, received="2023-03-04"),
    till_row(2, price=6.0, sold="2023-03-02 20:00:00", received="2023-03-03"),
    *[till_row(3, price=5.0)] * 2,
    till_row(4, "Mead", price=None),
    till_row(5, None),
    till_row(6, "Stout", price=3.0),
    till_row(None, "Stout", price=2.0),
    till_row(7, "Sour", price=9.0),
    till_row(7, "Sour", price=8.0),
    till_row(0, bar_id=None),
]


def make_distinct_drink_sales(bar_id, count):
    sale_time = "2023-03-09 20:00:00"
    return [
        till_row(100 + i, f"Drink {i}", sale_time, bar_id=bar_id) for i in range(count)
    ]


@pytest.fixture
def counted_bars(monkeypatch):
    """Record the IDs of bars whose sales the job pre-aggregates and checkpoints for its join."""
    bar_ids = set()

    def checkpoint_spy(takings_df):
        checkpointed_df = checkpoint(takings_df)
        bar_ids.update(row.bar_id for row in checkpointed_df.collect())
        return checkpointed_df

    monkeypatch.setattr(prices, "checkpoint", checkpoint_spy)
    return bar_ids


@pytest.mark.parametrize("busy_bar", [1, 2])
def test_edge_case_totals_match_for_skewed_and_small_bars(
    spark, tmp_path, configure, busy_bar
):
    configure(BROADCAST_SETTING, 0)
    data_dir = write_inputs(
        tmp_path, till_rows=[*EDGE_CASE_ROWS, *make_distinct_drink_sales(busy_bar, 100)]
    )
    assert collect_rows(daily_takings_vs_list_price(spark, data_dir)) == [
        (None, FIRST, 1, 5.0, 0.0, 0),
        (1, FIRST, 9, 39.0, 46.0, 5),
        (1, SECOND, 1, 6.0, 6.0, 0),
        (busy_bar, date(2023, 3, 9), 100, 500.0, 500.0, 0),
    ]


def test_small_bars_use_one_shuffle_and_no_join(spark, tmp_path, capsys, counted_bars):
    small_bar_rows = [
        row for bar_id in range(2, 12) for row in make_distinct_drink_sales(bar_id, 10)
    ]
    data_dir = write_inputs(
        tmp_path, till_rows=[*small_bar_rows, *map(till_row, range(50))]
    )
    daily_takings_vs_list_price(spark, data_dir).explain()
    _, upstream_plan = capsys.readouterr().out.split("partial_sum(sales")
    small_bar_plan, _ = upstream_plan.split("FileScan")
    assert small_bar_plan.count("Exchange") == 1
    assert "Join" not in small_bar_plan
    assert counted_bars == {1}


def test_all_bars_are_preaggregated_when_sales_have_low_cardinality(
    spark, tmp_path, counted_bars
):
    rows = [till_row(row, bar_id=bar_id) for bar_id in range(10) for row in range(20)]
    takings_df = daily_takings_vs_list_price(
        spark, write_inputs(tmp_path, till_rows=rows)
    )
    assert collect_rows(takings_df) == [
        (bar_id, FIRST, 20, 100.0, 100.0, 0) for bar_id in range(10)
    ]
    assert counted_bars == set(range(10))
