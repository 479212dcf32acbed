WITH summary AS (
    SELECT
        unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
        unnest([
            count(*), avg(trip_duration), stddev_samp(trip_duration), min(trip_duration),
            quantile_cont(trip_duration, 0.25), quantile_cont(trip_duration, 0.5),
            quantile_cont(trip_duration, 0.75), max(trip_duration)
        ]) AS value,
        max(trip_duration) AS longest
    FROM latest_trips
)
SELECT statistic, value, printf('%.6f', value) AS value_text,
    CASE WHEN statistic = 'max' AND longest >= 0 THEN
        CASE longest // 86400
            WHEN 0 THEN '' WHEN 1 THEN '1 day, ' ELSE longest // 86400 || ' days, '
        END
        || printf('%d:%02d:%02d', longest % 86400 // 3600, longest % 3600 // 60, longest % 60)
    END AS clock_text
FROM summary
