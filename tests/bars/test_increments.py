from datetime import date

import pytest

from tallyhouse.plans import bars
from tallyhouse.plans.bars.increments import SalesStore, running_usage_table
from tallyhouse.sources.outputs import Outputs
from tests.compare import assert_matches_reference, collect_rows, read_parquet_rows
from tests.tables import parse_datetime, till_row, write_bar_inputs, write_inputs

WEEKS = [date(2023, 2, 27), date(2023, 3, 6), date(2023, 3, 13)]

TILL_ROWS = [
    till_row(0, "Mead", received="2023-03-02"),
    till_row(1, "Fizz", received="2023-03-05 23:59:59"),
    till_row(2, None, received="2023-03-06"),
    till_row(3, "mule", sold="2023-03-05 20:00:00", received="2023-03-06"),
    till_row(3, "mule", sold="2023-03-05 20:00:00", received="2023-03-14", price=None),
    till_row(4, "Ale", received="2023-03-14"),
    till_row(5, "Cider", sold="soon", received="2023-03-14"),
]
# Columns: source_row, drink_id, price, first_batch, last_batch.
EXPECTED_SALES = [
    (0, 1, 5.0, WEEKS[0], WEEKS[0]),
    (1, 0, 5.0, WEEKS[0], WEEKS[0]),
    (3, 2, None, WEEKS[1], WEEKS[2]),
    (4, 3, 5.0, WEEKS[2], WEEKS[2]),
]


def assert_all_loaded_once(store):
    sales = store.sales.read()
    assert (
        collect_rows(
            sales, "source_row", "drink_id", "price", "first_batch", "last_batch"
        )
        == EXPECTED_SALES
    )
    assert collect_rows(store.drinks.read()) == list(
        enumerate(["Fizz", "Mead", "mule", "Ale"])
    )
    assert collect_rows(store.quarantine.read(), "source_row") == [(2,), (5,)]
    assert collect_rows(store.loaded.read(), "batch", "row_count") == list(
        zip(WEEKS, [2, 2, 3])
    )


def test_incremental_load_preserves_ids_applies_corrections_and_is_idempotent(
    spark, tmp_path, out
):
    for row_count in (4, len(TILL_ROWS)):
        data_dir = write_inputs(tmp_path, till_rows=TILL_ROWS[:row_count])
        bars.incremental_sales_load(spark, data_dir, str(out))
    files_before = set(out.rglob("*"))
    bars.incremental_sales_load(spark, data_dir, str(out))
    assert set(out.rglob("*")) == files_before

    store = SalesStore(Outputs(spark, str(out)))
    assert_all_loaded_once(store)
    *_, last_batch_dir = store.sales.batches().values()
    assert read_parquet_rows(last_batch_dir, "source_row") == [(3,), (4,)]


@pytest.mark.parametrize(
    ("table", "batch"), [("drinks", 1), ("current_sales", 2), ("loaded_batches", 2)]
)
def test_interrupted_load_resumes_after_new_rows_arrive(
    spark, tmp_path, out, stop_at, table, batch
):
    stop_at(table, batch)
    data_dir = write_inputs(tmp_path, till_rows=TILL_ROWS[:4])
    with pytest.raises(RuntimeError, match="stopped"):
        bars.incremental_sales_load(spark, data_dir, str(out))
    write_inputs(tmp_path, till_rows=TILL_ROWS)
    bars.incremental_sales_load(spark, data_dir, str(out))
    assert_all_loaded_once(SalesStore(Outputs(spark, str(out))))


def test_refresh_rewrites_only_dates_with_new_sales(spark, tmp_path, out):
    changes = bars.refresh_daily_usage(
        spark, write_bar_inputs(tmp_path, TILL_ROWS), str(out)
    )
    assert collect_rows(changes) == [
        (date(2023, 3, 5), 1, "copper mug", 1, 2, 34, False)
    ]
    usage_table = running_usage_table(Outputs(spark, str(out)))
    dates_by_batch = [
        read_parquet_rows(folder, "sale_date")
        for folder in usage_table.batches().values()
    ]
    assert [{sale_date.day for (sale_date,) in dates} for dates in dates_by_batch] == [
        {1, 5},
        {5},
    ]


def test_interrupted_and_retried_refresh_matches_full_rebuild(
    spark, odd_inputs, out, stop_at
):
    stop_at("running_usage")
    with pytest.raises(RuntimeError, match="stopped"):
        bars.refresh_daily_usage(spark, odd_inputs, str(out))
    for _ in range(2):
        changes = bars.refresh_daily_usage(spark, odd_inputs, str(out))
        assert_matches_reference(changes, "refresh_daily_usage", odd_inputs)
    refreshed = bars.refresh_daily_usage(
        spark, odd_inputs, str(out), since=date(1900, 1, 1)
    )
    refreshed = refreshed.drop("previous_count")
    rebuilt = bars.daily_usage_vs_stock(spark, odd_inputs)
    assert collect_rows(refreshed) == collect_rows(rebuilt, *refreshed.columns)


def test_stock_upsert_ignores_late_arriving_older_recount(spark, tmp_path, out):
    recounts = [
        (1, "flute", "0", "london", parse_datetime("2023-03-09")),
        (2, "flute", "many", "london", parse_datetime("2023-03-10")),
        (3, "flute", "50", "london", parse_datetime("2023-03-02")),
        (4, "horn", "6", "budapest", parse_datetime("2023-03-02")),
        (5, "horn", "7", "budapest", None),
    ]
    for row_count in (2, 5, 5):
        data_dir = write_bar_inputs(tmp_path, [], stock_recounts=recounts[:row_count])
        stock = bars.upsert_stock_recounts(spark, data_dir, str(out))
    assert collect_rows(stock, "bar_id", "glass_name", "stock", "action") == [
        (1, "copper mug", 34, "unchanged"),
        (1, "flute", 0, "updated"),
        (2, "flute", 1, "unchanged"),
        (2, "horn", 6, "inserted"),
    ]
    quarantined = read_parquet_rows(
        out / "quarantined_recounts", "recount_id", "reason"
    )
    assert quarantined == [(2, "no_number"), (5, "no_time")]


def test_catalog_upsert_uses_latest_response_regardless_of_arrival_order(
    spark, tmp_path, out
):
    def make_response(response_id, fetched_at, drink, glass):
        body = f'{{"drinks": [{{"strDrink": "{drink}", "strGlass": "{glass}"}}]}}'
        return response_id, parse_datetime(fetched_at), drink, body

    # The second response body is intentionally truncated.
    responses = [
        make_response(1, "2023-03-09", "FIZZ", "Goblet"),
        (2, parse_datetime("2023-03-09"), "mead", '{"drinks": ['),
        make_response(3, "2023-03-01", "Fizz", "Jar"),
        make_response(4, "2023-03-01", "Toddy", "Mug"),
    ]
    for row_count in (2, 4, 4):
        data_dir = write_bar_inputs(
            tmp_path, [], catalog_responses=responses[:row_count]
        )
        catalog = bars.upsert_drink_catalog(spark, data_dir, str(out))
    changed = collect_rows(catalog.filter("action <> 'unchanged'"))
    assert changed == [
        ("fizz", "goblet", 1, "updated"),
        ("toddy", "mug", 4, "inserted"),
    ]
    assert read_parquet_rows(out / "quarantined_responses") == [responses[1]]
