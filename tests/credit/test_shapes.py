import json
import re
from pathlib import Path
from statistics import fmean

import pandas as pd
import pytest

from tallyhouse.plans import bars, credit
from tallyhouse.plans.credit.shapes import UNUSED_SECTIONS
from tests.compare import collect_rows, read_parquet_rows
from tests.tables import account_docs, parse_datetime, report_docs, write_inputs


def test_wide_tables_have_typed_column_per_json_path(spark, tmp_path, out):
    # The last account document is intentionally truncated.
    accounts = account_docs(
        '{"account": {"user": {"id": 1, "ID": true}, "x": 1}, "n": 1, "mixed": [1.50], "e": {}}',
        '{"account": {"x": 1}, "n": 1.0, "mixed": "a", "tags": [{"a": 1}, "b"]}',
        '{"n": ',
    )
    reports = report_docs(
        '{"report": {"Session": {"a": 1}, "ScoreBlock": {"Delphi": [{"Score": 500}]}}}',
        '{"report": {"ScoreBlock": {"Delphi": [{"Score": 1}, {"Score": 2}]}}}',
        "{}",
    )
    data_dir = write_inputs(tmp_path, account_docs=accounts, report_docs=reports)
    assert collect_rows(
        credit.build_wide_document_tables(spark, data_dir, str(out))
    ) == [
        ("accounts", "account", "string", 2, 2, 0, None),
        ("accounts", "account.ID", "boolean", 2, 1, 1, None),
        ("accounts", "account.id", "number", 2, 1, 1, 1.0),
        ("accounts", "mixed", "string", 2, 0, 2, None),
        ("accounts", "n", "number", 2, 0, 1, 1.0),
        ("accounts", "tags", "array", 2, 1, None, None),
        ("reports", "Delphi.Score", "number", 3, 2, 1, 500.0),
        ("reports", "report.ScoreBlock.Delphi", "array", 3, 1, None, None),
    ]
    assert read_parquet_rows(
        out / "wide_accounts", "mixed", "account.ID", "account.id_3", "tags"
    ) == [
        ("[1.50]", True, 1, None),
        ("a", None, None, ['{"a":1}', "b"]),
    ]
    assert read_parquet_rows(out / "quarantined_accounts") == accounts[2:]
    assert read_parquet_rows(out / "score_warnings") == [(3, 2)]


def test_wide_reports_match_pandas_json_normalize(spark, small_sample):
    reports = []
    for path, text in read_parquet_rows(
        Path(small_sample, "report_docs.parquet"), "file_path", "doc"
    ):
        if re.fullmatch(r"reports/([^/]*/){3}[^/]*\.json", path):
            try:
                reports.append(json.loads(text or ""))
            except ValueError:
                continue
    flattened_pdf = pd.json_normalize(reports)
    expected_columns = [
        name
        for name in flattened_pdf
        if not re.match(rf"report\.({'|'.join(UNUSED_SECTIONS)})\b", name)
    ]

    profile_df = credit.build_wide_document_tables(spark, small_sample)
    rows = profile_df.where(
        "source = 'reports' AND column_name NOT LIKE 'Delphi%'"
    ).collect()
    assert sorted(row.column_name for row in rows) == sorted(expected_columns)
    for row in rows:
        values = flattened_pdf[row.column_name].dropna()
        assert (row.row_count, row.null_count) == (
            len(flattened_pdf),
            len(flattened_pdf) - len(values),
        )
        assert row.mean == (
            pytest.approx(fmean(values)) if row.kind == "number" else None
        )


def test_deeply_nested_reports_are_both_counted_and_pruned(spark, tmp_path):
    nested_docs = ['{"a":' * depth + "1" + "}" * depth for depth in (1, 990, 995)]
    data_dir = write_inputs(tmp_path, report_docs=report_docs(*nested_docs))
    assert credit.mean_credit_score(spark, data_dir).first().report_count == 3
    pruned_df = credit.prune_report_sections(spark, data_dir)
    assert collect_rows(pruned_df, "doc_id", "pruned_doc") == list(
        enumerate(nested_docs, start=1)
    )


def test_stringified_object_is_not_parsed_as_score_block_or_catalog_hit(
    spark, tmp_path
):
    blocks = ['{"Score": 500}', "{'Score': 500}", {"Score": 7, "note": 'it\'s "real"'}]
    reports = [
        json.dumps({"report": {"ScoreBlock": {"Delphi": [block]}}}) for block in blocks
    ]
    body = json.dumps({"drinks": ['{"strDrink": "Fake"}', {"strDrink": "Real"}]})
    docs = report_docs(*reports)
    responses = [(1, parse_datetime("2023-01-01"), "x", body)]
    data_dir = write_inputs(tmp_path, report_docs=docs, catalog_responses=responses)
    scores = collect_rows(credit.load_report_documents(spark, data_dir), "score")
    assert scores == [(None,), (None,), (7,)]
    hits = collect_rows(
        bars.explode_catalog_responses(spark, data_dir), "position", "drink_name"
    )
    assert hits == [(1, None), (2, "Real")]
