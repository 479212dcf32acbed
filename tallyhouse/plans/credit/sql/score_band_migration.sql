SELECT floor(first_score / 50)::BIGINT * 50 AS from_band,
    floor(last_score / 50)::BIGINT * 50 AS to_band,
    count(*) AS account_count, avg(last_score - first_score) AS mean_change
FROM (
    SELECT arg_min(score, pulled_at) AS first_score, arg_max(score, pulled_at) AS last_score
    FROM score_history
    GROUP BY account_id
    HAVING count(*) >= 2
)
GROUP BY ALL
