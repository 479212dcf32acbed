import gzip

import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.outputs import Outputs
from tallyhouse.sources.text_files import read_lines
from tests.compare import collect_rows, read_parquet_rows


def test_reads_csv_with_declared_schema(spark, tmp_path):
    text = 'glass_type,stock,bar\n"mug, ""big""",007,london\nflute,,\n'
    (tmp_path / "glass_inventory.csv").write_text(text)
    inventory_df = read_input(spark, str(tmp_path), "glass_inventory")
    assert collect_rows(inventory_df) == [
        ("flute", None, None),
        ('mug, "big"', "007", "london"),
    ]


def test_quarantines_malformed_csv_lines(spark, tmp_path, out, caplog):
    malformed_lines = ["2,paris,tab,extra", "3,rome", "one,london,tab"]
    lines = ["bar_id,bar_name,layout", *malformed_lines, "4,b,tab"]
    (tmp_path / "bar_sites.csv").write_text("\n".join(lines))
    sites_df = read_input(spark, str(tmp_path), "bar_sites", Outputs(spark, str(out)))
    assert collect_rows(sites_df, "bar_name") == [("b",)]
    assert read_parquet_rows(out / "quarantined_bar_sites_csv") == list(
        zip(malformed_lines)
    )
    assert "Left out 3 lines of bar_sites.csv" in caplog.text


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "bar_sites.csv").write_text("bar_name,bar_id,layout\n1,2,tab\n")
    with pytest.raises(Py4JJavaError, match="bar_sites.csv"):
        read_input(spark, str(tmp_path), "bar_sites").collect()


def test_missing_input_error_includes_input_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="input report_docs is not in"):
        read_input(spark, str(tmp_path), "report_docs")


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    lines = ["" if i % 7 == 0 else f"line {i} é" for i in range(500)]
    (tmp_path / "a +b%.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "z.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    actual = collect_rows(
        read_lines(spark, str(tmp_path)), "file_id", "file_path", "line_no", "line"
    )
    assert actual == [
        *(
            (1, "a +b%.txt", line_no, line)
            for line_no, line in enumerate(lines, start=1)
        ),
        (2, "sub/z.gz", 1, "first"),
        (2, "sub/z.gz", 2, "second"),
    ]


def test_reads_whole_documents_and_assigns_ids_in_path_order(spark, tmp_path):
    (tmp_path / "accounts" / "old").mkdir(parents=True)
    (tmp_path / "accounts" / "b.json").write_text("{\n}\n")
    (tmp_path / "accounts" / "old" / "a.json").write_text("{")
    docs_df = read_input(spark, str(tmp_path), "account_docs")
    assert collect_rows(docs_df, "doc_id", "file_path", "doc") == [
        (1, "accounts/b.json", "{\n}\n"),
        (2, "accounts/old/a.json", "{"),
    ]
