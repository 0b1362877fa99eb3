WITH deliveries AS (
    SELECT DISTINCT change_id, origin, read_time(lastmodifieddate) AS modified_at,
           epoch(as_utc(extracted_at) - modified_at) / 3600 AS lag_hours
    FROM case_changes
    WHERE modified_at IS NOT NULL
)
SELECT time_bucket(INTERVAL 6 HOURS, modified_at) - to_hours(back) AS period_start, origin,
       count(*) AS n_changes, count(*) FILTER (lag_hours > 24) AS n_late,
       max(lag_hours) AS max_lag_hours
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM deliveries)
GROUP BY period_start, origin
