SELECT account_id, coalesce(documents, 0) AS document_count, coalesce(pulls, 0) AS report_count,
    if(pulls IS NULL, 'no_report', if(documents IS NULL, 'no_account', 'matched'))
        AS status
FROM (SELECT user_id AS account_id, count(*) AS documents FROM accounts GROUP BY ALL)
FULL JOIN (SELECT account_id, count(*) AS pulls FROM reports GROUP BY ALL) USING (account_id)
WHERE account_id IS NOT NULL
