SELECT 'mean_score' AS section, NULL AS label, avg(score) AS value FROM reports
UNION ALL BY NAME
SELECT 'employment' AS section, employment_status AS label, count(*) AS value
FROM accounts
WHERE employment_status IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT 'score_range' AS section, score_range AS label, account_count AS value
FROM score_ranges
WHERE below_top
UNION ALL BY NAME
SELECT 'enriched' AS section, employment_status AS label, account_id, bank_name, active_accounts,
    outstanding_balance
FROM enriched
