import pytest

from tallyhouse.sources.arrivals import IngestionLog, cut_evenly
from tallyhouse.sources.inputs import InputSource
from tallyhouse.sources.outputs import Outputs
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import make_df, till_row, write_inputs, write_part


@pytest.fixture
def unread(spark, tmp_path, out):
    """Return a function that ingests an input's new rows as a fresh run would (None if no file changed)."""

    def ingest_new_rows(name, *columns):
        ingestion_log = IngestionLog(Outputs(spark, str(out)))
        source = InputSource(str(tmp_path), name)
        return ingestion_log.take(source, lambda df, _: collect_rows(df, *columns))

    return ingest_new_rows


def test_reads_only_new_files_and_keeps_duplicates_of_ingested_rows(
    tmp_path, out, unread
):
    write_part(tmp_path, "till_rows", "m", [till_row(0), till_row(1)])
    assert unread("till_rows") == [till_row(0), till_row(1)]
    assert unread("till_rows") is None
    write_part(tmp_path, "till_rows", "a [1]", [till_row(0)])
    assert unread("till_rows") == [till_row(0)]
    scanned_files = read_parquet_rows(
        out / "deliveries" / "2" / "fingerprints", "origin"
    )
    assert scanned_files == [("till_rows.parquet/a [1].parquet",)]


def test_rewritten_file_yields_only_added_rows_including_duplicates(tmp_path, unread):
    initial_rows = [till_row(0), till_row(0), till_row(1, drink="x", sold=None)]
    added_rows = [till_row(0), till_row(1, drink=None, sold="x")]
    write_inputs(tmp_path, till_rows=initial_rows)
    unread("till_rows")
    for expected in (added_rows, []):
        write_inputs(tmp_path, till_rows=added_rows + initial_rows)
        assert unread("till_rows") == expected


def test_compacting_expiring_and_restoring_files_does_not_reingest_rows(
    tmp_path, unread
):
    part_files = [
        write_part(tmp_path, "till_rows", str(i), [till_row(i)]) for i in range(3)
    ]
    unread("till_rows")
    for part_file in part_files:
        part_file.unlink()
    write_part(tmp_path, "till_rows", "compacted", map(till_row, (1, 2, 3)))
    assert unread("till_rows") == [till_row(3)]
    write_part(tmp_path, "till_rows", "0", [till_row(0)])
    assert unread("till_rows") == []


def test_appended_csv_yields_only_new_rows(tmp_path, unread):
    (tmp_path / "bar_sites.csv").write_text("bar_id,bar_name,layout\n1,a,tab\n")
    unread("bar_sites")
    (tmp_path / "bar_sites.csv").write_text(
        "bar_id,bar_name,layout\n1,a,tab\n2,b,tab\n"
    )
    assert unread("bar_sites") == [(2, "b", "tab")]


def test_raw_file_id_is_stable_across_runs(tmp_path, unread):
    (tmp_path / "accounts").mkdir()
    for doc_id, name, text in [(1, "m", "{}"), (2, "a", "{}"), (1, "m", "{ }")]:
        (tmp_path / "accounts" / f"{name}.json").write_text(text)
        actual = unread("account_docs", "doc_id", "file_path", "doc")
        assert actual == [(doc_id, f"accounts/{name}.json", text)]


def test_rows_are_not_marked_ingested_when_processing_fails(
    spark, tmp_path, out, unread
):
    source = InputSource(write_inputs(tmp_path, till_rows=[till_row(0)]), "till_rows")
    with pytest.raises(ZeroDivisionError):
        IngestionLog(Outputs(spark, str(out))).take(source, lambda *_: 1 / 0)
    assert unread("till_rows") == [till_row(0)]


def test_batches_follow_arrival_order_and_keep_ties_together(spark):
    arrivals = [*range(30), *[12] * 30]
    batched_df = cut_evenly(
        make_df(spark, "arrival bigint", zip(arrivals)), "arrival", 3
    )
    batched_rows = collect_rows(batched_df, "batch_no", "arrival")
    assert [arrival for _, arrival in batched_rows] == sorted(arrivals)
    assert len(set(batched_rows)) == 30 and batched_rows[0][0] < batched_rows[-1][0]
