"""Jobs that process account documents and credit reports."""

from tallyhouse.plans.credit.accounts import (
    account_report_coverage,
    approx_distinct_accounts,
    bank_exposure_summary,
    employment_status_counts,
    enrich_bank_data,
    upsert_accounts,
)
from tallyhouse.plans.credit.documents import (
    load_account_documents,
    load_report_documents,
)
from tallyhouse.plans.credit.pack import credit_report_pack
from tallyhouse.plans.credit.scores import (
    conflicting_reports,
    latest_report_per_account,
    mean_credit_score,
    month_end_scores,
    score_band_migration,
    score_changes,
    score_chunk_ranges,
    score_range_counts,
)
from tallyhouse.plans.credit.shapes import (
    document_field_census,
    flatten_account_documents,
    prune_report_sections,
)
from tallyhouse.plans.credit.wide import build_wide_document_tables

__all__ = [
    "account_report_coverage",
    "approx_distinct_accounts",
    "bank_exposure_summary",
    "build_wide_document_tables",
    "conflicting_reports",
    "credit_report_pack",
    "document_field_census",
    "employment_status_counts",
    "enrich_bank_data",
    "flatten_account_documents",
    "latest_report_per_account",
    "load_account_documents",
    "load_report_documents",
    "mean_credit_score",
    "month_end_scores",
    "prune_report_sections",
    "score_band_migration",
    "score_changes",
    "score_chunk_ranges",
    "score_range_counts",
    "upsert_accounts",
]
