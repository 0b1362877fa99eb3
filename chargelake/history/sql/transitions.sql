-- uses: timed_versions
WITH stays AS (
    FROM timed_versions
    WINDOW timeline AS (PARTITION BY id ORDER BY modified_at)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
), moves AS (
    SELECT id, status AS from_status, lead(status) OVER in_turn AS to_status,
           epoch(lead(modified_at) OVER in_turn - modified_at) / 3600 AS hours
    FROM stays
    WINDOW in_turn AS (PARTITION BY id ORDER BY modified_at)
)
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT id) AS n_cases,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves
WHERE hours IS NOT NULL
GROUP BY from_status, to_status
