"""Small input tables dense in edge cases: nulls, ties, duplicates, boundary values and malformed text.

All values, including the corrupted documents, are synthetic. Rows are sampled from the pools below
with a fixed seed, and satisfy only the key and required-column constraints of the real inputs.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from random import Random

from tests.tables import (
    account_docs,
    make_account_json,
    report_docs,
    make_report_json,
    trip,
)

# 02:30 on 2023-03-12 does not exist in the test session's time zone.
_SALE_TIMES = [
    *(
        f"2023-03-{day:02} {hour:02}:30:00"
        for day in (10, 11, 12, 14)
        for hour in (1, 2, 23)
    ),
    "2023/03/12 00:29:59",
    "2023/03/13 00:00:00",
    "03-12-2023 00:30",
    "02-29-2000 00:00",
    "2031-01-01 00:00:00",
]
_BAD_TIMES = [
    None,
    "",
    "2023-02-29 10:00:00",
    "2023-03-12 24:00:00",
    "2023-03-12 10:00:60",
    "2023-03-12T10:00:00",
    "2023-03-12 10:00:0Z",
    "2023-03-12 10:00:0 ",
    "2023-3-12 10:00:00",
    "13-03-2023 10:00",
    "2023-03-12",
]
_DRINKS = [
    None,
    "",
    "Fizz",
    "fizz",
    " Fizz",
    "MULE",
    "frappé",
    "100%",
    "_",
    "🍋",
    "ｚ",
    "Mead",
    "x",
]
_GLASSES = [
    None,
    "",
    "flute",
    "flute",
    "Flute",
    "coper mug",
    "copper mug",
    "tumbler",
    "coupé",
]
_STOCKS = [None, "", "0", "1", "2", "003", "4 pcs", "2.9", "-3", " 5", "٣", "9" * 19]
_BARS = [None, "london", "london", "London", "budapest", "new york", "twin", "nowhere"]
_INTEGER_FIELD_VALUES = [
    None,
    0,
    7,
    "7",
    "0612",
    -7,
    50,
    100,
    649,
    612.5,
    "n/a",
    " 7",
    True,
    "9" * 19,
    [7],
    {},
]
_MALFORMED_JSON = [
    None,
    "",
    "null",
    "7",
    "[{}]",
    '{"a":1',
    "{'a':1}",
    "{} x",
    "{}{}",
    "{},{}",
    "<p>",
]

_CATALOG = [
    (-4, "Gin Fizz", "Tumbler"),
    (2, "FIZZ", "Flute"),
    (3, "fizz", "Horn"),
    (5, "Ginger Mule", "Copper Mug"),
    (8, "Éclat FRAPPÉ", "COUPÉ"),
    (9, "100% 🍋", "flute"),
    (10, "a_b", None),
    (11, "A_B ｚ", "Flute"),
    (12, None, "Flute"),
    (13, "", "Tumbler"),
    (14, " Mead", "Horn"),
]
_SITES = [
    (1, "london"),
    (2, "budapest"),
    (3, "new york"),
    (4, "twin"),
    (-5, "twin"),
    (6, "shut"),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "till_rows": _generate_till_rows(rng),
        "feed_lines": _generate_feed_lines(rng),
        "bar_sites": [(*site, "tab") for site in _SITES],
        "glass_inventory": [_generate_stock_count(rng) for _ in range(90)],
        "stock_recounts": [
            (
                i - 5,
                *_generate_stock_count(rng),
                rng.choice([None, *_make_boundary_timestamps(9, 6)]),
            )
            for i in range(120)
        ],
        "drink_catalog": _CATALOG,
        "catalog_responses": _generate_responses(rng),
        "account_docs": _generate_accounts(rng),
        "report_docs": _generate_reports(rng),
        "cab_trips": _generate_trips(rng),
        "trip_lines": _generate_trip_lines(rng),
    }


def _make_boundary_timestamps(first_day: int, num_days: int) -> list[datetime]:
    """Return consecutive midnights in March 2023, plus the microsecond before each."""
    midnights = [datetime(2023, 3, first_day + offset) for offset in range(num_days)]
    return [
        *midnights,
        *(midnight - timedelta(microseconds=1) for midnight in midnights),
    ]


def _choose_value(
    rng: Random, typical_values: list, edge_values: list, edge_probability: float = 0.15
):
    return rng.choice(
        edge_values if rng.random() < edge_probability else typical_values
    )


def _generate_till_rows(rng: Random) -> list[tuple]:
    arrival_times = [
        *_make_boundary_timestamps(11, 5),
        datetime(2023, 3, 13, 1, 30),
        datetime(2023, 3, 13, 1, 30, 0, 1),
    ]
    values_by_key = {}
    for _ in range(500):
        bar_id = rng.choice([1, 1, 1, 2, 3, 4, -5, 99])
        source_row = _choose_value(
            rng, list(range(-3, 70)), [127, 128, 10**15, -(10**15)], 0.05
        )
        received_at = rng.choice(arrival_times)
        sale_time = _choose_value(rng, _SALE_TIMES, _BAD_TIMES)
        drink = _choose_value(rng, ["Fizz"], _DRINKS, 0.7)
        price = rng.choice([None, math.nan, 0.0, -0.0, -1.5, 4.25, 4.25, 4.25, 425.0])
        values_by_key[bar_id, source_row, received_at] = sale_time, drink, price
    distinct_rows = [
        (*key[:2], *values, key[2]) for key, values in values_by_key.items()
    ]
    return distinct_rows + rng.choices(distinct_rows, k=80)


def _generate_stock_count(rng: Random) -> tuple:
    return rng.choice(_GLASSES), rng.choice(_STOCKS), rng.choice(_BARS)


def _generate_feed_lines(rng: Random) -> list[tuple]:
    layouts = [
        ("tab", "\t", "2023-03-12 02:30:00"),
        ("comma_ymd", ",", "2023/03/12 02:30:00"),
        ("comma_mdy", ",", "03-12-2023 02:30"),
        ("pipes", ",", "2023/03/12 02:30:00"),
    ]
    drinks = [
        "",
        '""',
        " Fizz ",
        '"Gin, Tonic"',
        '"The ""Best"""',
        "a\\b",
        "#1",
        "null",
        "🍋",
    ]
    rows = []
    for file_id, (layout, separator, sale_time) in enumerate(layouts * 2):
        for line_no in range(1 if file_id < len(layouts) else 2, 40):
            fields = [
                _choose_value(
                    rng, ["7", "007"], ["", "-1", "1.0", "9" * 19, '"7"', "#7"]
                ),
                _choose_value(rng, [sale_time], [*_BAD_TIMES[1:], *_SALE_TIMES[-5:]]),
                _choose_value(rng, ["Fizz"], drinks, 0.5),
                _choose_value(
                    rng, ["4.5", "-3", ""], ["NaN", "4.5 ", "free", '"4.5"', '""', "1d"]
                ),
            ]
            num_fields = _choose_value(rng, [4], [0, 1, 3, 5])
            line = separator.join((fields * 2)[:num_fields])
            rows.append((file_id, line_no, file_id % 3, layout, line))
        rows.append((file_id, 40, file_id % 3, layout, f"1{separator}" * 30_000))
        rows.append((file_id, 41, file_id % 3, layout, " "))
    return rows


def _generate_responses(rng: Random) -> list[tuple]:
    drink_entries = [
        '{"strDrink": "FIZZ", "strGlass": "Goblet"}',
        '{"strDrink": "Fizz", "strGlass": "FLUTE"}',
        '{"strDrink": "A_b", "strGlass": "Jar"}',
        '{"strDrink": "Caf\\u00e9 \\"Noir\\"", "strGlass": ""}',
        '{"strDrink": "Toddy", "strGlass": null}',
        '{"strGlass": "Jar"}',
        "null",
        "7",
    ]
    drink_lists = [
        ", ".join(rng.choices(drink_entries, k=rng.randrange(5))) for _ in range(25)
    ]
    bodies = [f'{{"drinks": [{drink_list}]}}' for drink_list in drink_lists]
    bodies += ["{}", '{"drinks": null}', '{"drinks": "None Found"}', *_MALFORMED_JSON]
    return [
        (i, rng.choice(_make_boundary_timestamps(1, 1)), "fizz", body)
        for i, body in enumerate(bodies)
    ]


def _with_misplaced_documents(documents: list[tuple], *paths: str) -> list[tuple]:
    *_, landed_at, text = documents[0]
    return documents + [(-i, path, landed_at, text) for i, path in enumerate(paths)]


def _generate_accounts(rng: Random) -> list[tuple]:
    def generate_account_json() -> str:
        user = {
            "id": _choose_value(rng, list(range(1, 14)), _INTEGER_FIELD_VALUES),
            "employmentStatus": rng.choice([None, "", "STUDENT", "student", "RETIRED"]),
            "bankName": rng.choice([None, 'Bank, "the"', "Crédit"]),
            "name": rng.choice([{"firstName": "Ana", "lastName": None}, {}, "Ana"]),
            "salary": rng.choice([{"amount": rng.choice(_INTEGER_FIELD_VALUES)}, [1]]),
            "addressHistory": rng.choice([[], [{}], [{"id": 1}, None, 2]]),
            "a.b": {"": {"blob": '{"inner": 1}', "flag": False, "rate": 1.5}},
        }
        sampled_fields = {
            key: value for key, value in user.items() if rng.random() < 0.9
        }
        return make_account_json(
            _choose_value(rng, list(range(1, 14)), _INTEGER_FIELD_VALUES),
            _choose_value(rng, [sampled_fields], [None, {}, [], "gone"]),
            updatedTimestamp=rng.choice(
                [None, -1, 1678588200000, "1678588200001", "soon"]
            ),
            deletedTimestamp=_choose_value(rng, [None], [0, "1678588200000", "yes"]),
        )

    texts = [generate_account_json() for _ in range(70)]
    texts += ["{}", '{"account": 7}', '\n{\n"accountId": 3\n}\n', *_MALFORMED_JSON]
    return _with_misplaced_documents(
        account_docs(*texts), "accounts/old/1.json", "accounts/1.json\n", "1.json"
    )


def _generate_reports(rng: Random) -> list[tuple]:
    timestamps = [
        "2022-05-31T23:59:59",
        "2022-07-01 00:00:00",
        "2023-03-12 02:30:00",
        "2023-03-12T02:30:00",
        "2023-03-12T02:30:01",
        "2023-06-30 23:59:59",
        "2023-07-01T00:00:00",
    ]
    texts = [
        make_report_json(
            _choose_value(rng, [7, 7, 7, *range(3, 20)], _INTEGER_FIELD_VALUES),
            _choose_value(rng, timestamps, [*_BAD_TIMES, 20230312]),
            *rng.choices(
                _INTEGER_FIELD_VALUES + _INTEGER_FIELD_VALUES[1:9] * 3,
                k=_choose_value(rng, [1], [0, 2]),
            ),
            active=rng.choice(_INTEGER_FIELD_VALUES),
            balance=rng.choice(_INTEGER_FIELD_VALUES),
        )
        for _ in range(220)
    ]
    template = (
        '{"account-id": 1, "pulled-timestamp": "2023-01-01 00:00:00", "report": %s}'
    )
    score_blocks = ['{"Score": 5}', "[null]", '[5, {"Score": 5}]', "null"]
    texts += [
        template % f'{{"ScoreBlock": {{"Delphi": {block}}}}}' for block in score_blocks
    ]
    texts += [
        template % "[]",
        template % '{"ScoreBlock": 1, "Summary": "none"}',
        "{}",
        *_MALFORMED_JSON,
    ]
    return _with_misplaced_documents(
        report_docs(*texts), "reports/a/b/1.json", "reports/a/b/c/1.JSON"
    )


def _generate_trips(rng: Random) -> list[tuple]:
    start_times = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 5, 31, 23, 59),
        datetime(2023, 6, 5, 4),
    ]
    durations = [600, 600, 600, 600, 900, 1, 0, -60, 90_000, 172_799, 172_800]
    edge_values = {
        "id": [None, "7", "ID7", "idid7", "id", "id" + "9" * 19],
        "vendor_id": [None, 2, -3],
        "pickup_datetime": _BAD_TIMES,
        "dropoff_datetime": _BAD_TIMES,
        "passenger_count": [None, -1, 0, 6, 7],
        "pickup_longitude": [
            None,
            math.nan,
            0.0,
            -0.0,
            -74.27,
            -74.025,
            -73.92,
            -73.68,
            -73.67,
        ],
        "pickup_latitude": [None, math.nan, 40.48, 40.49, 40.7, 40.82, 40.92],
        "dropoff_longitude": [None, math.nan, 0.0, -73.92, -73.985, 151.2],
        "dropoff_latitude": [None, math.nan, -0.0, 40.82],
        "store_and_fwd_flag": [None, "Y", "y", ""],
        "trip_duration": [None, 3600, 5_000_000],
    }
    rows = []
    for row_no in range(-10, 390):
        pickup = rng.choice(start_times) + timedelta(
            seconds=rng.choice([0, 0, 30, 61, 91, 900])
        )
        duration = rng.choice(durations)
        fields = {
            "pickup_datetime": str(pickup),
            "dropoff_datetime": str(pickup + timedelta(seconds=duration)),
            "pickup_longitude": rng.choice(
                [-73.99, -73.9902, -73.99041, -73.9906, -73.95]
            ),
            "pickup_latitude": rng.choice([40.75, 40.7502, 40.75041, 40.7506]),
            "trip_duration": duration,
        }
        edge_case_columns = [name for name in edge_values if rng.random() < 0.08]
        fields |= {name: rng.choice(edge_values[name]) for name in edge_case_columns}
        rows.append(trip(row_no, **fields))
    return rows + [
        (1000 + i, *row[1:]) for i, row in enumerate(rng.choices(rows, k=40))
    ]


def _generate_trip_lines(rng: Random) -> list[tuple]:
    headers = [
        "id,vendor_id,pickup_latitude",
        "Trip_Duration,extra,ID,id",
        "vendor_id",
        "",
        None,
    ]
    edge_values = ["", "-0", "007", "9" * 19, "4.5", "1e-3", "NaN", " 7", "two", '"7"']
    rows = [(len(headers), 1, "id,no_records")]
    for file_id, header in enumerate(headers):
        if header is not None:
            rows.append((file_id, 1, header))
        for line_no in range(2, 30):
            num_fields = _choose_value(rng, [(header or "").count(",") + 1], [0, 2, 5])
            fields = [
                _choose_value(rng, ["7", "-12"], edge_values, 0.1 * i)
                for i in range(num_fields)
            ]
            rows.append((file_id, line_no, ",".join(fields)))
    return rows
