"""The bar reports on a few rows at the edges of their rules, with results worked out by hand."""

import math
from datetime import date

import pytest

from tallyhouse.plans import bars
from tests.compare import JobCase, run_checks_concurrently
from tests.tables import parse_datetime, till_row, trip, write_bar_inputs


def march_date(day):
    return date(2023, 3, day)


def make_sales_on_days(*days):
    return [
        till_row(row, sold=f"2023-03-0{day} 20:00:00") for row, day in enumerate(days)
    ]


def make_sales_with_prices(drink, *prices):
    return [
        till_row(row, drink, sold=f"2023-03-01 1{row}:00:00", price=price)
        for row, price in enumerate(prices)
    ]


def make_drink_inputs(*drinks):
    return {"till_rows": [till_row(row, drink) for row, drink in enumerate(drinks)]}


INVALID_INPUTS = {
    "till_rows": [
        till_row(0),
        till_row(0, None, sold="soon", price=math.nan),
        till_row(1, sold="2023-02-30 20:00:00"),
        till_row(2, "Stout", price=None),
        till_row(3, "Mead"),
        till_row(0, "Stout", bar_id=9),
    ],
    "glass_inventory": [
        ("flute", "0", "london"),
        ("coper mug", "few", "london"),
        ("copper mug", "1", "london"),
        (None, None, "London"),
    ],
    "cab_trips": [trip(1), trip(2, id="id1"), trip(3, id=None), trip(4, id=None)],
}

CASES = {
    bars.peak_glasses_in_use: JobCase(
        # The first glass is back at exactly 21:00, and the second not until 21:30.
        {
            "till_rows": [
                till_row(0, sold=f"2023-03-01 {time}")
                for time in ("20:00:00", "20:30:00", "21:00:00", "21:29:59")
            ]
        },
        [(1, "flute", 2, 3, parse_datetime("2023-03-01 21:29:59"), 1)],
    ),
    bars.usage_vs_stock_as_of: JobCase(
        # A recount at midnight is not before the day that then begins.
        {
            "till_rows": [*make_sales_on_days(2, 3), till_row(9, "Mead")],
            "stock_recounts": [
                (1, "flute", "0", "london", parse_datetime("2023-03-02"))
            ],
        },
        [
            (march_date(1), 1, "horn", 1, None, None, None),
            (march_date(2), 1, "flute", 1, 2, None, False),
            (march_date(3), 1, "flute", 1, 0, parse_datetime("2023-03-02"), True),
        ],
    ),
    bars.shortage_streaks: JobCase(
        {"till_rows": make_sales_on_days(1, 1, 1, 2, 2, 2, 2, 3, 3, 4, 4, 4, 6, 6, 6)},
        [
            (march_date(1), march_date(2), 2, 2),
            (march_date(4), march_date(4), 1, 1),
            (march_date(6), march_date(6), 1, 1),
        ],
        "first_date last_date day_count worst_shortfall",
    ),
    bars.glass_purchase_plan: JobCase(
        {
            "till_rows": [
                *make_sales_on_days(1, 1, 2, 2, 2),
                till_row(9, "Mead"),
                till_row(0, bar_id=9),
            ]
        },
        [
            (1, "copper mug", 34, 0, 0, 0, 34),
            (1, "flute", 2, 3, 1, 1, 0),
            (1, "horn", 0, 1, 1, 1, 0),
            (2, "flute", 1, 0, 0, 0, 1),
        ],
    ),
    bars.first_prices: JobCase(
        {
            "till_rows": [
                *make_sales_with_prices("Fizz", None, math.nan, 0.0, 5.0),
                *make_sales_with_prices("Mead", None),
            ]
        },
        [(1, "Fizz", 0.0, 2)],
    ),
    bars.price_history: JobCase(
        {"till_rows": make_sales_with_prices("Fizz", 5.0, None, 5.0, 6.0, 5.0)},
        [
            (
                1,
                "Fizz",
                1,
                5.0,
                parse_datetime("2023-03-01 10:00"),
                parse_datetime("2023-03-01 13:00"),
                2,
            ),
            (
                1,
                "Fizz",
                2,
                6.0,
                parse_datetime("2023-03-01 13:00"),
                parse_datetime("2023-03-01 14:00"),
                1,
            ),
            (1, "Fizz", 3, 5.0, parse_datetime("2023-03-01 14:00"), None, 1),
        ],
    ),
    bars.daily_takings_vs_list_price: JobCase(
        {
            "till_rows": [
                *make_sales_with_prices("Fizz", math.nan, 5.1, 6.2, 6.2),
                *make_sales_with_prices("Mead", None),
            ]
        },
        [(1, march_date(1), 5, 17.5, 20.4, 2)],
    ),
    bars.suspect_list_prices: JobCase(
        {
            "till_rows": [
                *make_sales_with_prices("Doubled", 10.0, 5.0, 5.0),
                *make_sales_with_prices("Free", 0.0),
                *make_sales_with_prices("Halved", 2.5, 5.0, 5.0),
                *make_sales_with_prices("Near", 9.99, 5.0, 5.0),
            ]
        },
        [
            ("Doubled", 5.0, "too_high"),
            ("Free", 0.0, "not_positive"),
            ("Halved", 5.0, "too_low"),
        ],
        "drink usual_price fault",
    ),
    bars.drink_counts_by_bar: JobCase(
        make_drink_inputs("b", "b", "a", "B", None),
        [(1, "B", 1, 2, 0.25), (1, "a", 1, 3, 0.25), (1, "b", 2, 1, 0.5)],
    ),
    bars.feed_delays: JobCase(
        # The sales are at 20:00 on the 1st, so these are -1, 4, 72 and just over 72 hours.
        {
            "till_rows": [
                till_row(0, received=f"2023-03-0{time}")
                for time in ("1 19:59", "2 00:00", "4 20:00", "4 20:00:01")
            ]
        },
        [(1, 4, 1, 1, 38.0, 72.0, 72)],
    ),
    bars.feed_sequence_gaps: JobCase(
        {"till_rows": [*map(till_row, (3, 3, 4, 6, 10**12)), till_row(5, bar_id=2)]},
        [(1, 5, 5, 1), (1, 7, 10**12 - 1, 10**12 - 7)],
    ),
    bars.check_not_null: JobCase(
        INVALID_INPUTS,
        [
            ("glass_inventory", "glass_type", 4, 1, 0, False),
            ("glass_inventory", "stock", 4, 1, 1, False),
            ("till_rows", "drink", 6, 1, 0, False),
            ("till_rows", "price", 6, 2, 0, False),
            ("till_rows", "sale_time", 6, 0, 2, False),
        ],
        where="NOT passed",
    ),
    bars.check_unique_keys: JobCase(
        INVALID_INPUTS,
        [
            ("cab_trips", "id1", "", 2),
            ("glass_inventory", "london", "copper mug", 2),
            ("till_rows", "1", "0", 2),
        ],
    ),
    bars.check_foreign_keys: JobCase(
        INVALID_INPUTS,
        [
            ("catalog_glass", "horn", 1),
            ("catalog_glass", "tumbler", 1),
            ("sale_bar", "9", 1),
            ("sale_drink", "Mead", 1),
            ("sale_drink", "Stout", 2),
            ("stock_bar", "London", 1),
        ],
    ),
    bars.reconcile_sales_to_report: JobCase(
        INVALID_INPUTS,
        [
            *(
                (1, it, 1)
                for it in ("bad_time", "no_drink", "no_glass", "no_stock", "reported")
            ),
            (9, "unknown_bar", 1),
        ],
    ),
    bars.glass_dimension: JobCase(
        INVALID_INPUTS, [(0, "copper mug", 1, "london"), (1, "flute", 0, "london")]
    ),
    bars.catalog_by_initial: JobCase(
        make_drink_inputs(),
        [(1, "g", 1), (2, "f", 1), (3, "g", 2), (4, "m", 1)],
        "catalog_order letter position",
    ),
    bars.catalog_search: JobCase(
        make_drink_inputs("FIZZ", "gin ", "G_n", None),
        [("FIZZ", 1, 2), ("FIZZ", 2, 1), ("gin ", 1, 1)],
        "term catalog_order hit_rank",
    ),
    bars.catalog_first_match: JobCase(
        make_drink_inputs("FIZZ", "gin", "Stout", None),
        [("FIZZ", 2, 2, "flute"), ("Stout", 0, None, None), ("gin", 2, 1, "tumbler")],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")

    def check(job):
        CASES[job].check(
            job(spark, write_bar_inputs(root / job.__name__, **CASES[job].tables))
        )

    return run_checks_concurrently(check, CASES)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_what_was_worked_out_by_hand(outcomes, job):
    outcomes[job].result()
