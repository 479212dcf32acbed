"""Test the bar inference, approximation and forecasting jobs against ground truth."""

from collections import Counter
from datetime import date
from statistics import mean

import pytest

from tallyhouse.plans import bars
from tallyhouse.plans.bars.forecast import forecast_week
from tests.compare import (
    query,
    collect_rows,
    read_parquet_rows,
    is_within_edit_distance,
)
from tests.tables import make_df, till_row, write_bar_inputs


def assert_best_sellers_within_bounds(spark, data_dir):
    sql = "SELECT date_trunc('week', sold_at)::DATE, lower(drink), count(*) FROM sales GROUP BY ALL"
    exact_counts = {(week, drink): count for week, drink, count in query(data_dir, sql)}
    weekly_totals = Counter()
    for (week, _), count in exact_counts.items():
        weekly_totals[week] += count

    reported = bars.approx_frequent_drinks(spark, data_dir).collect()
    for week, drink, week_sales, estimate in reported:
        assert week_sales == weekly_totals[week]
        assert exact_counts[week, drink] >= 0.004 * week_sales
        assert abs(estimate - exact_counts[week, drink]) <= 0.001 * week_sales
    required_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * weekly_totals[key[0]]
    }
    assert required_keys and required_keys <= {row[:2] for row in reported}


@pytest.mark.parametrize("inputs", ["medium_sample", "odd_inputs"])
def test_best_sellers_are_within_error_bounds(spark, request, inputs):
    assert_best_sellers_within_bounds(spark, request.getfixturevalue(inputs))


def test_best_sellers_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    def make_drink_name(index):
        return (
            "common"
            if index % 190 == 0
            else "rarer" if index % 270 == 1 else str(index)
        )

    till_rows = (till_row(index, make_drink_name(index)) for index in range(100_000))
    assert_best_sellers_within_bounds(spark, write_bar_inputs(tmp_path, till_rows))


def test_suggests_closest_canonical_name(spark, tmp_path):
    raw_names = [
        "Fizz",
        "FIZZ",
        "fiz",
        "Fiz",
        " fi🍋z",
        "ginger mole",
        "meed",
        "fiad",
        "beer",
        None,
    ]
    till_rows = [till_row(index, drink) for index, drink in enumerate(raw_names)]
    assert collect_rows(
        bars.suggest_name_fixes(spark, write_bar_inputs(tmp_path, till_rows))
    ) == [
        ("drink", " fi🍋z", "fizz", 2, 1),
        ("drink", "fiad", "fizz", 2, 1),
        ("drink", "fiz", "fizz", 1, 2),
        ("drink", "ginger mole", "ginger mule", 1, 1),
        ("drink", "meed", "mead", 1, 1),
        ("glass", "coper mug", "copper mug", 1, 1),
    ]


@pytest.mark.parametrize("inputs", ["small_sample", "odd_inputs"])
def test_drink_suggestions_match_brute_force_search(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    name_counts = query(
        data_dir, "SELECT lower(drink), count(*) FROM till_rows GROUP BY ALL"
    )
    catalog_names = {
        name
        for (name,) in query(data_dir, "SELECT lower(drink_name) FROM drink_catalog")
    }
    expected = []
    for name, row_count in name_counts:
        if name is not None and name not in catalog_names:
            matches = [
                (n, candidate)
                for candidate in catalog_names - {None}
                for n in (1, 2)
                if is_within_edit_distance(name, candidate, n)
            ]
            expected += [
                (name, candidate, distance, row_count)
                for distance, candidate in sorted(matches)[:1]
            ]
    fixes = (
        bars.suggest_name_fixes(spark, data_dir).filter("kind = 'drink'").drop("kind")
    )
    assert expected and collect_rows(fixes) == expected


def test_inferred_layouts_load_same_sales_as_declared_layouts(
    spark, medium_sample, tmp_path
):
    declared = bars.ingest_feed_files(spark, medium_sample, str(tmp_path / "declared"))
    inferred = bars.load_unknown_feed(spark, medium_sample, str(tmp_path / "guessed"))
    assert collect_rows(
        inferred.filter("input = 'feed_lines'"), *declared.columns
    ) == collect_rows(declared)

    sql = "SELECT count(*) FROM feed_lines WHERE line <> '' AND (line_no > 1 OR layout = 'tab')"
    rejected_count = len(
        read_parquet_rows(tmp_path / "declared" / "quarantined_feed_lines")
    )
    assert [(declared.count() + rejected_count,)] == query(medium_sample, sql)
    quarantined_inputs = read_parquet_rows(
        tmp_path / "guessed" / "quarantined_feed_lines", "input"
    )
    assert quarantined_inputs.count(("feed_lines",)) == rejected_count

    # The new bars' files all cover the same week, regardless of their date format.
    new_bar_sales = inferred.filter("input = 'unknown_feed_lines'")
    file_ids = query(medium_sample, "SELECT DISTINCT file_id FROM unknown_feed_lines")
    assert collect_rows(new_bar_sales.select("file_id").distinct()) == file_ids
    assert (
        quarantined_inputs.count(("unknown_feed_lines",)) < 0.03 * new_bar_sales.count()
    )
    out_of_range = new_bar_sales.filter(
        "to_date(sold_at) NOT BETWEEN '2023-03-29' AND '2023-04-04'"
    )
    assert out_of_range.count() < 0.005 * new_bar_sales.count()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_sample, out):
    rows = bars.forecast_glass_demand(spark, medium_sample, str(out)).collect()
    model_mae = mean(abs(row.forecast_count - row.actual_count) for row in rows)
    baseline_mae = mean(abs(row.last_week_count - row.actual_count) for row in rows)
    assert model_mae < 0.9 * baseline_mae
    assert read_parquet_rows(out / "glass_forecast_error") == [
        pytest.approx((model_mae, baseline_mae))
    ]


@pytest.mark.parametrize("inputs", ["small_sample", "odd_inputs"])
def test_forecast_covers_seven_days_for_every_glass_with_history(
    spark, request, inputs
):
    data_dir = request.getfixturevalue(inputs)
    forecast = bars.forecast_glass_demand(spark, data_dir)
    sql = """
        SELECT bar_id, glass_name, DATE '2023-03-13' + ahead::INT AS day,
            sum(if(sale_date = DATE '2023-03-13' + ahead::INT, glass_count, 0)),
            sum(if(sale_date = DATE '2023-03-06' + ahead::INT, glass_count, 0))
        FROM daily_usage, range(7) AS days(ahead)
        GROUP BY bar_id, glass_name, ahead
        HAVING bool_or(sale_date BETWEEN '2023-02-20' AND '2023-03-12')"""
    assert collect_rows(forecast.drop("forecast_count")) == query(data_dir, sql)
    assert all(
        0 <= count < 1e6 for (count,) in collect_rows(forecast, "forecast_count")
    )


def run_forecast(spark, daily_counts):
    """Forecast the fourth week of March from one glass's daily counts, starting on March 1."""
    rows = [
        (1, "flute", date(2023, 3, day))
        for day, count in enumerate(daily_counts, start=1)
        for _ in range(count)
    ]
    sales = make_df(spark, "bar_id bigint, glass_name string, sale_date date", rows)
    forecast = forecast_week(sales, date(2023, 3, 22), history_weeks=3)
    return [
        count for _, count in collect_rows(forecast, "forecast_date", "forecast_count")
    ]


def test_forecast_follows_weekly_seasonality_and_ignores_future_sales(spark):
    weekly_pattern = [5, 5, 20, 30, 10, 0, 2]
    assert (
        run_forecast(spark, weekly_pattern * 3)
        == run_forecast(spark, weekly_pattern * 3 + [99] * 7)
        == weekly_pattern
    )


def test_forecast_is_robust_to_single_day_outlier(spark):
    assert max(run_forecast(spark, [10] * 9 + [20_000] + [10] * 11)) < 15
