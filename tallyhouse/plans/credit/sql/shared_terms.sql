account_objects AS (
    SELECT * FROM (SELECT * REPLACE (if(json_valid(doc), doc, NULL) AS doc) FROM account_docs)
    WHERE regexp_full_match(file_path, 'accounts/[^/]*\.json') AND json_type(doc) = 'OBJECT'
),
report_objects AS (
    SELECT * FROM (SELECT * REPLACE (if(json_valid(doc), doc, NULL) AS doc) FROM report_docs)
    WHERE regexp_full_match(file_path, 'reports(/[^/]*){4}\.json') AND json_type(doc) = 'OBJECT'
),
accounts AS (
    SELECT doc_id, file_path, doc,
        integers[1] AS account_id, integers[2] AS user_id, integers[3] AS salary_amount,
        integers[4] AS created, integers[5] AS updated, integers[6] AS deleted,
        doc ->> '$.account.user.employmentStatus' AS employment_status,
        doc ->> '$.account.user.bankName' AS bank_name
    FROM (
        SELECT *, [
            try_cast(regexp_extract(leaf, '^-?[0-9]{1,18}$') AS BIGINT)
            FOR leaf IN json_extract_string(doc, [
                '$.accountId', '$.account.user.id', '$.account.user.salary.amount',
                '$.createdTimestamp', '$.updatedTimestamp', '$.deletedTimestamp'
            ])
        ] AS integers
        FROM account_objects
    )
),
reports AS (
    SELECT doc_id, file_path, integers[1] AS account_id,
        if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = pulled_text, parsed, NULL) AS pulled_at,
        if(score_blocks = 1, integers[2], NULL) AS score, integers[2] AS first_score, score_blocks,
        integers[3] AS active_accounts, integers[4] AS outstanding_balance
    FROM (
        SELECT *,
            replace(doc ->> '$."pulled-timestamp"', 'T', ' ') AS pulled_text,
            try_strptime(pulled_text, '%Y-%m-%d %H:%M:%S') AS parsed,
            coalesce(json_array_length(doc, '$.report.ScoreBlock.Delphi'), 0)::INT AS score_blocks,
            doc -> '$.report.Summary.Payment_Profiles.CPA.Bank' AS bank,
            [
                try_cast(regexp_extract(leaf, '^-?[0-9]{1,18}$') AS BIGINT)
                FOR leaf IN [
                    doc ->> '$."account-id"',
                    doc ->> '$.report.ScoreBlock.Delphi[0].Score',
                    bank ->> 'Total_number_of_Bank_Active_accounts_',
                    bank ->> 'Total_outstanding_balance_on_Bank_active_accounts'
                ]
            ] AS integers
        FROM report_objects
    )
),
latest_reports AS (
    SELECT account_id, doc_id, pulled_at, score, active_accounts, outstanding_balance
    FROM reports
    WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY pulled_at DESC, doc_id) = 1
),
score_history AS (
    SELECT account_id, pulled_at, arg_min(score, doc_id) AS score
    FROM reports
    WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
),
score_ranges AS (
    SELECT range_start, format('{} - {}', range_start, range_start + 50) AS score_range,
        count(score) AS account_count, range_start + 50 < top_score AS below_top
    FROM (
        SELECT max(score) AS top_score, unnest(generate_series(0, max(score), 50)) AS range_start
        FROM latest_reports
    )
    LEFT JOIN latest_reports ON score >= range_start AND score < range_start + 50
    GROUP BY ALL
),
enriched AS (
    SELECT accounts.doc_id, accounts.account_id, employment_status, bank_name,
        pulled_at, score, active_accounts, outstanding_balance
    FROM accounts
    JOIN latest_reports ON user_id = latest_reports.account_id
),
-- Every value of every document, down to but not into arrays.
document_values AS (
    WITH RECURSIVE tree(source, doc_id, landed_at, keys, value) AS (
        SELECT source, doc_id, landed_at, []::VARCHAR[], doc::JSON
        FROM (
            SELECT 'accounts' AS source, * FROM account_objects
            UNION ALL SELECT 'reports', * FROM report_objects
        )
        UNION ALL
        SELECT source, doc_id, landed_at,
            list_append(keys, child.key), coalesce(child.value, 'null')
        FROM (
            SELECT *, unnest(map_entries(json_transform(value, '"MAP(VARCHAR, JSON)"'))) AS child
            FROM tree
            WHERE json_type(value) = 'OBJECT'
        )
    )
    SELECT *, CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS kind
    FROM tree
)
