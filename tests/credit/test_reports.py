import json

import pytest

from tallyhouse.plans import credit
from tallyhouse.plans.credit.shapes import UNUSED_SECTIONS
from tests.compare import (
    assert_matches_reference,
    read_csv_rows,
    query,
    collect_rows,
    read_parquet_rows,
)
from tests.tables import (
    account_docs,
    make_account_json,
    report_docs,
    make_report_json,
    write_inputs,
)

BANK = 'Crédit, "the" Bank'
# Intentionally truncated to test handling of malformed JSON.
TRUNCATED_JSON = '{"account'

ACCOUNTS = account_docs(
    make_account_json(11, {"id": 1, "employmentStatus": "STUDENT", "bankName": BANK}),
    make_account_json(12, {"id": "2", "employmentStatus": "STUDENT"}),
    make_account_json(13, {"employmentStatus": "RETIRED"}),
    make_account_json(14, {"id": 4}),
    TRUNCATED_JSON,
)
REPORTS = report_docs(
    make_report_json(1, "2023-01-02T00:00:00", "0049", active=2, balance=250),
    make_report_json("1", "2023-01-02 00:00:00", 500, active=8, balance=8),
    make_report_json(2, "2023-01-02T00:00:00", 160, active="junk", balance=None),
    make_report_json(2, "2023-01-01T00:00:00", 1, active=9, balance=9),
    make_report_json(3, "2023-01-01T00:00:00", 700, 700),
    TRUNCATED_JSON,
)
ENRICHED_HEADER = "user-uuid,employment_status,bank_name,no. active bank accounts,total outstanding balance"


@pytest.fixture(params=["tables", "folders"])
def data_dir(request, tmp_path):
    """Write the same documents in each supported input format: Parquet tables or JSON files."""
    if request.param == "tables":
        return write_inputs(tmp_path, account_docs=ACCOUNTS, report_docs=REPORTS)
    misplaced_doc = (
        0,
        "reports/a/b/too_shallow.json",
        None,
        make_report_json(1, "2024-01-01T00:00:00", 1),
    )
    for _, path, _, text in [*ACCOUNTS, *REPORTS, misplaced_doc]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    return str(tmp_path)


def assert_enriched_csv(output_dir):
    header, *rows = read_csv_rows(output_dir / "enriched_bank_data")
    assert ",".join(header) == ENRICHED_HEADER
    assert sorted(rows) == [
        ["11", "STUDENT", BANK, "2", "250"],
        ["12", "STUDENT", "", "", ""],
    ]


def test_report_pack_overwrites_all_four_reports(spark, small_sample, data_dir, out):
    for input_dir in (small_sample, data_dir):
        credit.credit_report_pack(spark, input_dir, str(out))
    assert read_csv_rows(out / "average_credit_score") == [
        ["Average Credit Score"],
        ["177.5"],
    ]
    assert read_csv_rows(out / "employment_status_counts") == [
        ["Employment Status", "Count"],
        ["STUDENT", "2"],
        ["RETIRED", "1"],
    ]
    assert read_csv_rows(out / "score_range_counts") == [
        ["Score Range", "Count"],
        ["0 - 50", "1"],
        ["50 - 100", "0"],
        ["100 - 150", "0"],
    ]
    assert_enriched_csv(out)
    assert read_parquet_rows(out / "score_warnings") == [(1, 5)]
    for quarantine_table in ("quarantined_accounts", "quarantined_reports"):
        assert read_parquet_rows(out / quarantine_table, "doc") == [(TRUNCATED_JSON,)]


def test_standalone_enrichment_writes_same_csv(spark, data_dir, out):
    credit.enrich_bank_data(spark, data_dir, str(out))
    assert_enriched_csv(out)


def test_loaders_write_valid_documents_and_quarantine_invalid_ones(
    spark, data_dir, out
):
    credit.load_account_documents(spark, data_dir, str(out))
    credit.load_report_documents(spark, data_dir, str(out))
    accounts = read_parquet_rows(out / "account_table", "account_id", "user_id")
    assert accounts == [(11, 1), (12, 2), (13, None), (14, 4)]
    reports = read_parquet_rows(out / "report_table", "score", "score_warning")
    assert reports == [
        (None, True),
        (1, False),
        (49, False),
        (160, False),
        (500, False),
    ]
    assert read_parquet_rows(out / "quarantined_accounts", "file_path") == [
        (ACCOUNTS[-1][1],)
    ]
    assert read_parquet_rows(out / "quarantined_reports", "file_path") == [
        (REPORTS[-1][1],)
    ]


def test_downstream_jobs_run_on_loaded_tables(spark, odd_inputs, out):
    credit.load_account_documents(spark, odd_inputs, str(out))
    credit.load_report_documents(spark, odd_inputs, str(out))
    for job in (credit.bank_exposure_summary, credit.score_chunk_ranges):
        assert_matches_reference(job(spark, str(out)), job.__name__, odd_inputs)


def test_stale_version_does_not_overwrite_or_undelete_account(spark, tmp_path, out):
    exports = account_docs(
        make_account_json(1, {"bankName": "new"}, updatedTimestamp=20),
        make_account_json(2, {}, updatedTimestamp=20, deletedTimestamp=20),
        make_account_json(3, {}, updatedTimestamp=20, deletedTimestamp=20),
        make_account_json(1, {"bankName": "old"}, updatedTimestamp=10),
        make_account_json(2, {"bankName": "old"}, updatedTimestamp=10),
        make_account_json(3, {"bankName": "reopened"}, updatedTimestamp=30),
    )
    for doc_count in (3, 6, 6):
        data_dir = write_inputs(tmp_path, account_docs=exports[:doc_count])
        accounts_df = credit.upsert_accounts(spark, data_dir, str(out))
    assert collect_rows(accounts_df, "account_id", "bank_name") == [
        (1, "new"),
        (3, "reopened"),
    ]


def test_account_upsert_resumes_after_failure(spark, odd_inputs, out, stop_at):
    stop_at("current_accounts")
    with pytest.raises(RuntimeError, match="stopped"):
        credit.upsert_accounts(spark, odd_inputs, str(out))
    accounts_df = credit.upsert_accounts(spark, odd_inputs, str(out))
    assert_matches_reference(accounts_df, "upsert_accounts", odd_inputs)


@pytest.mark.parametrize("inputs", ["small_sample", "odd_inputs"])
def test_pruning_removes_only_unused_sections(spark, request, tmp_path, inputs):
    data_dir = request.getfixturevalue(inputs)
    pruned = collect_rows(credit.prune_report_sections(spark, data_dir))
    originals = query(data_dir, "SELECT doc_id, doc FROM report_objects")
    for (doc_id, removed_count, kept_sections, pruned_json), (
        original_id,
        original_json,
    ) in zip(pruned, originals, strict=True):
        document = json.loads(original_json)
        sections = (
            document["report"] if isinstance(document.get("report"), dict) else {}
        )
        dropped = [sections.pop(name) for name in UNUSED_SECTIONS if name in sections]
        assert (doc_id, removed_count, kept_sections) == (
            original_id,
            len(dropped),
            ",".join(sorted(sections)),
        )
        assert json.dumps(json.loads(pruned_json)) == json.dumps(document)

    pruned_dir = write_inputs(
        tmp_path, report_docs=report_docs(*(row[3] for row in pruned))
    )
    pruned_twice = collect_rows(credit.prune_report_sections(spark, pruned_dir))
    assert [row[1:] for row in pruned_twice] == [(0, *row[2:]) for row in pruned]


@pytest.mark.parametrize("inputs", ["medium_sample", "odd_inputs"])
def test_approx_distinct_accounts_is_close_to_exact_counts(spark, request, inputs):
    data_dir = request.getfixturevalue(inputs)
    sql = """
        WITH pulls AS (
            SELECT account_id, date_trunc('month', pulled_at)::DATE AS month
            FROM reports
            WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL
        )
        SELECT month, count(*), count(DISTINCT account_id),
            (SELECT count(DISTINCT account_id) FROM pulls AS old WHERE old.month <= pulls.month)
        FROM pulls
        GROUP BY month"""
    estimates = collect_rows(credit.approx_distinct_accounts(spark, data_dir))
    for estimate, exact in zip(estimates, query(data_dir, sql), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_duplicates_do_not_change_estimates_when_cardinality_exceeds_sketch_size(
    spark, tmp_path
):
    json_template = make_report_json("%d", "2023-0%d-01 00:00:00")
    docs_df = spark.range(60_000).selectExpr(
        "'reports/a/b/c/d.json' AS file_path",
        f"format_string('{json_template}', id % 45000, id div 30000 + 1) AS doc",
    )
    runs = []
    for batch_df in (docs_df, docs_df.sample(0.3, seed=0)):
        batch_df.write.parquet(str(tmp_path / "report_docs.parquet"), mode="append")
        runs.append(collect_rows(credit.approx_distinct_accounts(spark, str(tmp_path))))
    first, second = ([row[2:] for row in run] for run in runs)
    assert first == second
    assert first == [
        pytest.approx(exact, rel=0.03) for exact in [(30_000,) * 2, (30_000, 45_000)]
    ]
