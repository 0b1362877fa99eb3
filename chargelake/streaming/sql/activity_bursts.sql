WITH activities AS (
    SELECT DISTINCT assetid, id, read_time(lastmodifieddate) AS moment
    FROM case_changes
    WHERE assetid IS NOT NULL AND moment IS NOT NULL
), gaps AS (
    SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY assetid ORDER BY moment)) AS seconds
    FROM activities
), runs AS (
    SELECT *, count(*) FILTER (seconds > 21600) OVER (PARTITION BY assetid ORDER BY moment) AS burst
    FROM gaps
)
SELECT assetid, min(moment) AS first_at, max(moment) AS last_at, count(*) AS n_activities,
       count(DISTINCT id) AS n_cases
FROM runs
GROUP BY assetid, burst
HAVING count(*) >= 5
