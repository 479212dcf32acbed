SELECT count(*) AS report_count, count(score) AS scored_count, avg(score) AS average_score,
    max(score) AS max_score
FROM reports
