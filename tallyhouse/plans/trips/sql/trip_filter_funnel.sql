WITH stages(stage_no, stage, rows_left) AS (
    SELECT 0, 'raw', count(*) FROM cab_trips
    UNION ALL SELECT 1, 'complete', count(*) FROM complete_trips
    UNION ALL SELECT 2, 'deduplicated', count(*) FROM latest_trips
    UNION ALL SELECT 3, 'passengers', count(*) FROM latest_trips WHERE rules_passed >= 1
    UNION ALL SELECT 4, 'duration', count(*) FROM latest_trips WHERE rules_passed >= 2
    UNION ALL SELECT 5, 'latitude', count(*) FROM latest_trips WHERE rules_passed >= 3
    UNION ALL SELECT 6, 'longitude', count(*) FROM latest_trips WHERE rules_passed >= 4
    UNION ALL SELECT 7, 'times', count(*) FROM trips
)
SELECT *, coalesce(lag(rows_left) OVER (ORDER BY stage_no) - rows_left, 0) AS rows_removed
FROM stages
