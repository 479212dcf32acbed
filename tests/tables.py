"""Builders for small test inputs. All names, documents and places in the tests are fictional."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_datetime = datetime.fromisoformat


def _make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    column_types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from flat rows, distributed across three partitions."""
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema).repartition(3)


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write or overwrite the given input tables in a data directory and return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _make_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def write_part(
    folder: Path, table: str, part_name: str, rows: Iterable[Sequence]
) -> Path:
    """Add a Parquet part file to an input table's directory and return the file's path."""
    path = folder / f"{table}.parquet" / f"{part_name}.parquet"
    path.parent.mkdir(exist_ok=True)
    pq.write_table(_make_arrow_table(SCHEMAS[table], rows), path)
    return path


def till_row(
    source_row: int,
    drink: str | None = "Fizz",
    sold: str | None = "2023-03-01 20:00:00",
    received: str = "2023-03-02",
    price: float | None = 5.0,
    bar_id: int = 1,
) -> tuple:
    """Build a ``till_rows`` row."""
    return bar_id, source_row, sold, drink, price, parse_datetime(received)


def write_bar_inputs(
    folder: Path, till_rows: Iterable[Sequence], **overrides: Iterable
) -> str:
    """Write till rows and reference tables for two bars. Mead's glass (Horn) has no inventory."""
    default_tables = {
        "bar_sites": [(1, "london", "tab"), (2, "budapest", "comma_ymd")],
        "glass_inventory": [
            ("flute", "2", "london"),
            ("coper mug", "34 glasses", "london"),
            ("flute", "1", "budapest"),
        ],
        "drink_catalog": [
            (1, "Gin Fizz", "Tumbler"),
            (2, "Fizz", "Flute"),
            (3, "Ginger Mule", "Copper Mug"),
            (4, "Mead", "Horn"),
        ],
    }
    return write_inputs(folder, till_rows=till_rows, **{**default_tables, **overrides})


def trip(row_no: int, **changes: object) -> tuple:
    """Build a ``cab_trips`` row that is valid and unique by default. `changes` override fields."""
    defaults = {
        "id": f"id{row_no}",
        "vendor_id": 1,
        "pickup_datetime": "2023-01-02 09:00:00",
        "dropoff_datetime": "2023-01-02 09:10:00",
        "passenger_count": 2,
        "pickup_longitude": -74.0 + row_no / 1e5,
        "pickup_latitude": 40.75,
        "dropoff_longitude": -73.97,
        "dropoff_latitude": 40.76,
        "store_and_fwd_flag": "N",
        "trip_duration": 600,
    }
    return row_no, *{**defaults, **changes}.values()


def make_trip_csv(trips: Iterable[Sequence]) -> str:
    """Serialize `trip` rows as CSV text with a header and all strings quoted."""
    header = [field.split()[0] for field in SCHEMAS["cab_trips"].split(",")]
    return "".join(
        ",".join(map(json.dumps, row[1:])) + "\n" for row in [header, *trips]
    )


def make_account_json(account_id: object, user: object, **fields: object) -> str:
    """Build an account document as a JSON string."""
    return json.dumps({"accountId": account_id, "account": {"user": user}, **fields})


def make_report_json(
    account_id: object,
    pulled_at: object,
    *scores: object,
    active: object = 1,
    balance: object = 100,
) -> str:
    """Build a credit report as a JSON string, with one score block for each of `scores`."""
    bank_summary = {
        "Total_number_of_Bank_Active_accounts_": active,
        "Total_outstanding_balance_on_Bank_active_accounts": balance,
    }
    sections = {
        "ScoreBlock": {"Delphi": [{"Score": score} for score in scores]},
        "Summary": {"Payment_Profiles": {"CPA": {"Bank": bank_summary}}},
    }
    return json.dumps(
        {"account-id": account_id, "pulled-timestamp": pulled_at, "report": sections}
    )


def account_docs(*texts: str | None) -> list[tuple]:
    """Build ``account_docs`` rows with arrival times one minute apart, in the order given."""
    return _make_documents("accounts", texts)


def report_docs(*texts: str | None) -> list[tuple]:
    """Build ``report_docs`` rows with arrival times one minute apart, in the order given."""
    return _make_documents("reports/a/b/c", texts)


def _make_documents(folder: str, texts: Iterable[str | None]) -> list[tuple]:
    return [
        (
            doc_id,
            f"{folder}/{doc_id}.json",
            datetime(2023, 1, 1, *divmod(doc_id, 60)),
            text,
        )
        for doc_id, text in enumerate(texts, start=1)
    ]
