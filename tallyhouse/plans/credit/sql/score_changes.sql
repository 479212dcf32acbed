SELECT account_id, pulled_at, score,
    lag(score) OVER by_time AS previous_score,
    score - lag(score) OVER by_time AS score_change,
    (pulled_at::DATE - lag(pulled_at::DATE) OVER by_time)::INT AS days_since
FROM score_history
WINDOW by_time AS (PARTITION BY account_id ORDER BY pulled_at)
