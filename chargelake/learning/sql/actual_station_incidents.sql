-- uses: incident_rows
SELECT asset_id, count(*) FILTER (created_at < '2026-03-01') AS n_earlier,
       count(*) FILTER (created_at::DATE BETWEEN '2026-03-01' AND '2026-05-31') > 0 AS had_incident
FROM stations LEFT JOIN incident_rows USING (asset_id)
GROUP BY asset_id
