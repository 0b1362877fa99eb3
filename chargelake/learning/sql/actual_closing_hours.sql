-- uses: incident_rows
SELECT case_id,
       if(closed_at >= created_at, epoch(closed_at - created_at) / 3600, NULL) AS actual_hours
FROM incident_rows
WHERE created_at >= '2025-07-01'
