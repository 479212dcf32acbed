import pytest
from pyspark.errors import AnalysisException

from tallyhouse.sources.database import Database
from tallyhouse.sources.outputs import Outputs
from tests.compare import read_csv_rows, collect_rows, read_parquet_rows
from tests.tables import make_df

SCHEMA = "id bigint, name string"


def test_replace_table_overwrites_only_target_table(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "notes.txt").write_text("keep")
    outputs = Outputs(spark, str(tmp_path))
    outputs.replace_table("names", make_df(spark, SCHEMA, [(1, "old")]), ["id"])
    stored_df = outputs.replace_table(
        "names", make_df(spark, SCHEMA, [(2, "new")]), ["id"]
    )
    assert (
        collect_rows(stored_df, "name")
        == read_parquet_rows(tmp_path / "names", "name")
        == [("new",)]
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "own_file", ["names", "names/ledger.csv", "names/2023/ledger.csv"]
)
def test_write_fails_if_output_path_contains_unrelated_file(spark, tmp_path, own_file):
    (tmp_path / own_file).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / own_file).write_text("keep")
    outputs = Outputs(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, [(1, "a")])
    for write in (
        lambda: outputs.replace_table("names", df),
        lambda: outputs.replace_csv("names", df, {"name": "Name"}),
        lambda: Database(spark, str(tmp_path)).replace("names", SCHEMA, df),
    ):
        with pytest.raises(FileExistsError, match="not a job's output"):
            write()
    assert (tmp_path / own_file).read_text() == "keep"


def test_csv_report_preserves_special_characters(spark, tmp_path):
    names = ['Bank, "the"', " Crédit ", "back\\slash", "two\nlines", None]
    headers = {"name": "Bank Name", "id": "no. of accounts"}
    df = make_df(spark, SCHEMA, enumerate(names))
    Outputs(spark, str(tmp_path)).replace_csv("banks", df, headers, order=["id"])
    expected = [[name or "", str(row_id)] for row_id, name in enumerate(names)]
    assert read_csv_rows(tmp_path / "banks") == [list(headers.values()), *expected]


def test_empty_csv_report_includes_header(spark, tmp_path):
    Outputs(spark, str(tmp_path)).replace_csv(
        "banks", make_df(spark, SCHEMA, []), {"name": "Bank"}
    )
    assert read_csv_rows(tmp_path / "banks") == [["Bank"]]


def test_append_matches_columns_by_name_and_replace_recreates_table(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    database.replace("names", SCHEMA, make_df(spark, SCHEMA, [(1, "a")]))
    database.append(
        "names", make_df(spark, "NAME string, extra string, Id bigint", [("b", "x", 2)])
    )
    assert collect_rows(database.table("names")) == [(1, "a"), (2, "b")]

    database.replace("names", "id bigint")
    assert (database.table("names").columns, database.table("names").count()) == (
        ["id"],
        0,
    )


def test_run_script_executes_in_order_and_stops_at_first_error(spark, tmp_path):
    database = Database(spark, str(tmp_path))
    script = """
        -- A semicolon in a comment; or in a string, ends nothing.
        CREATE TABLE notes USING parquet AS SELECT 'a;b' AS note;
        INSERT INTO notes SELECT upper(note) FROM notes;
        INSERT INTO notes SELECT note FROM no_such_table;
        INSERT INTO notes VALUES ('never');
    """
    with pytest.raises(AnalysisException, match="no_such_table"):
        database.run_script(script)
    notes_df = database.query(
        "SELECT note FROM notes WHERE note <> :unwanted", unwanted="a;b"
    )
    assert collect_rows(notes_df) == [("A;B",)]
    assert spark.catalog.currentDatabase() == "default"
