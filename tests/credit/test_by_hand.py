"""The credit reports on a few documents at the edges of their rules, worked out by hand."""

from datetime import date

import pytest

from tallyhouse.plans import credit
from tests.compare import JobCase, run_checks_concurrently
from tests.tables import (
    account_docs,
    make_account_json,
    parse_datetime,
    report_docs,
    make_report_json,
    write_inputs,
)

END_OF_APRIL = parse_datetime("2023-04-30 23:59:59")
START_OF_JUNE = parse_datetime("2023-06-01")

# Account 1's second and third reports tie, and account 2's latest has no single score.
REPORT_HISTORY = {
    "report_docs": report_docs(
        make_report_json(1, "2023-04-30T23:59:59", -7),
        make_report_json("1", "2023-06-01 00:00:00", 100),
        make_report_json(1, "2023-06-01T00:00:00", 300),
        make_report_json(2, "2023-07-01 00:00:00", 50),
        make_report_json(2, "2023-07-02 00:00:00", 60, 70),
        make_report_json(2, "2023-07-02 00:00:00"),
        make_report_json(3, "never", 500),
    ),
    "account_docs": account_docs(
        make_account_json(1, {"id": "01", "employmentStatus": "retired"}),
        make_account_json(1, {"id": 1, "employmentStatus": "retired"}),
        make_account_json(4, {"id": 4, "employmentStatus": "Retired"}),
        make_account_json("5", None),
    ),
}

CASES = {
    credit.latest_report_per_account: JobCase(
        REPORT_HISTORY,
        [
            (1, 2, START_OF_JUNE, 100, 1, 100),
            (2, 5, parse_datetime("2023-07-02"), None, 1, 100),
        ],
    ),
    credit.conflicting_reports: JobCase(
        REPORT_HISTORY, [(1, START_OF_JUNE, 2, 2, 2, 100, 300)]
    ),
    credit.month_end_scores: JobCase(
        REPORT_HISTORY,
        [
            (1, date(2023, 4, 1), -7, END_OF_APRIL, 1),
            (1, date(2023, 5, 1), -7, END_OF_APRIL, 0),
            (1, date(2023, 6, 1), 100, START_OF_JUNE, 1),
        ],
    ),
    credit.score_changes: JobCase(
        REPORT_HISTORY,
        [
            (1, END_OF_APRIL, -7, None, None, None),
            (1, START_OF_JUNE, 100, -7, 107, 32),
            (2, parse_datetime("2023-07-01"), 50, None, None, None),
        ],
    ),
    credit.score_band_migration: JobCase(REPORT_HISTORY, [(-50, 100, 1, 107.0)]),
    credit.score_range_counts: JobCase(
        REPORT_HISTORY,
        [
            (0, "0 - 50", 0, True),
            (50, "50 - 100", 0, False),
            (100, "100 - 150", 1, False),
        ],
    ),
    credit.account_report_coverage: JobCase(
        REPORT_HISTORY,
        [
            (1, 2, 3, "matched"),
            (2, 0, 3, "no_account"),
            (3, 0, 1, "no_account"),
            (4, 1, 0, "no_report"),
        ],
    ),
    credit.employment_status_counts: JobCase(
        REPORT_HISTORY, [("Retired", 1, 2), ("retired", 2, 1)]
    ),
    credit.flatten_account_documents: JobCase(
        REPORT_HISTORY,
        [(4, "account", "null", None, None), (4, "accountId", "string", "5", None)],
        where="doc_id = 4",
    ),
    credit.document_field_census: JobCase(
        REPORT_HISTORY,
        [
            (
                "accounts",
                "accountId",
                "number",
                3,
                parse_datetime("2023-01-01 00:01"),
                parse_datetime("2023-01-01 00:03"),
            ),
            (
                "accounts",
                "accountId",
                "string",
                1,
                parse_datetime("2023-01-01 00:04"),
                parse_datetime("2023-01-01 00:04"),
            ),
        ],
        where="path = 'accountId'",
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cases")

    def check(job):
        CASES[job].check(
            job(spark, write_inputs(root / job.__name__, **CASES[job].tables))
        )

    return run_checks_concurrently(check, CASES)


@pytest.mark.parametrize("job", CASES)
def test_job_returns_what_was_worked_out_by_hand(outcomes, job):
    outcomes[job].result()
