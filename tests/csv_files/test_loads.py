import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.fields import split_quoted
from tallyhouse.plans import trips
from tallyhouse.plans.csv_files import load_csv_inferred
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import make_df, trip, make_trip_csv


@settings(deadline=None, max_examples=4)
@given(lines=st.lists(st.text('a,"é ', min_size=1, max_size=9), min_size=200))
def test_split_quoted_matches_stdlib_csv_reader(spark, lines):
    def parse_fields(line):
        records = list(csv.reader([line, "end"]))
        return records[0] if len(records) == 2 else None

    lines_df = make_df(spark, "id bigint, line string", enumerate(lines))
    split_df = lines_df.select("id", split_quoted(F.col("line")))
    assert collect_rows(split_df) == list(enumerate(map(parse_fields, lines)))


def test_loads_one_typed_table_per_distinct_header(spark, tmp_path, out):
    # The last two lines of the first file are intentionally malformed.
    file_contents = {
        "a.csv": ',"cost, net",name,Name\n1,"2.5","say ""hi""",\n\n3,4,x\n4,5,x,"open\n',
        "b.csv": ',"cost, net",name,Name\r\n01,-1e1, 7,""\r\n',
        "c.csv": "alone\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    for _ in range(2):
        profile_df = load_csv_inferred(spark, str(tmp_path / "in"), str(out))
    assert collect_rows(profile_df.drop("header")) == [
        (1, "", "bigint", 2, 0, 1, 1.0),
        (1, "alone", "string", 0, 0, 0, None),
        (2, "cost, net", "double", 2, 0, 2, -3.75),
        (3, "name", "string", 2, 0, 2, 5.0),
        (4, "Name", "string", 2, 2, 0, None),
    ]
    table_dir = (
        out / read_parquet_rows(out / "csv_columns", "header", "table_name")[0][1]
    )
    assert read_parquet_rows(table_dir, "column_1", "cost, net", "name", "Name_4") == [
        (1, -10.0, " 7", None),
        (1, 2.5, 'say "hi"', None),
    ]
    rejected = read_parquet_rows(
        out / "quarantined_csv_lines", "file_path", "line", "reason"
    )
    assert rejected == [
        ("a.csv", "3,4,x", "field_count"),
        ("a.csv", '4,5,x,"open', "open_quote"),
    ]


def test_clean_trips_reads_csv_with_quoted_fields(spark, tmp_path):
    (tmp_path / "trips").mkdir()
    (tmp_path / "trips" / "a.csv").write_text(make_trip_csv([trip(1), trip(2)]))
    assert collect_rows(trips.clean_trips(spark, str(tmp_path)), "id") == [(1,), (2,)]
