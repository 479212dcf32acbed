SELECT
    ['detail', 'bank', 'total'][1 + grouping(bank_name) + grouping(employment_status)]
        AS level,
    bank_name, employment_status, count(*) AS account_count,
    sum(outstanding_balance)::BIGINT AS total_balance,
    quantile_cont(outstanding_balance, 0.5) AS median_balance, avg(score) AS mean_score
FROM enriched
GROUP BY ROLLUP (bank_name, employment_status)
