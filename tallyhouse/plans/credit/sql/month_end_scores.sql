SELECT account_id, month::DATE AS month_start, arg_max(score, pulled_at) AS score,
    max(pulled_at) AS pulled_at, count(*) FILTER (pulled_at >= month) AS reports_in_month
FROM generate_series(DATE '2022-07-01', DATE '2023-06-01', INTERVAL 1 MONTH) AS months(month)
JOIN score_history ON pulled_at < month + INTERVAL 1 MONTH
GROUP BY account_id, month
