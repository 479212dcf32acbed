SELECT account_id, pulled_at, count(*) AS report_count,
    count(DISTINCT [score, active_accounts, outstanding_balance]) AS version_count,
    min(doc_id) AS kept_doc_id, min(score) AS min_score, max(score) AS max_score
FROM reports
WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL
GROUP BY ALL
HAVING version_count > 1
