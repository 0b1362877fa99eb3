-- uses: incident_rows
WITH spans AS (
    SELECT asset_id, greatest(created_at, TIMESTAMP '2025-07-01') AS since,
           least(closed_at, TIMESTAMP '2026-07-01') AS till
    FROM incident_rows
    WHERE created_at IS NOT NULL AND (closed_at IS NOT NULL OR NOT is_finished(status))
      AND since < till
), levels AS (
    SELECT asset_id, moment, sum(sum(step)) OVER (PARTITION BY asset_id ORDER BY moment) AS n_open
    FROM (SELECT asset_id, unnest([since, till]) AS moment, unnest([1, -1]) AS step FROM spans)
    GROUP BY asset_id, moment
), outages AS (
    SELECT asset_id, epoch(max(moment) - min(moment)) / 3600 AS hours
    FROM (
        SELECT *, count_if(n_open = 0) OVER (PARTITION BY asset_id ORDER BY moment DESC) AS outage
        FROM levels
    )
    GROUP BY asset_id, outage
)
SELECT asset_id, count(hours) AS n_outages, coalesce(sum(hours), 0) AS down_hours,
       coalesce(max(hours), 0) AS longest_hours, (8760 - down_hours) / 8760 AS availability
FROM stations LEFT JOIN outages USING (asset_id)
GROUP BY asset_id
