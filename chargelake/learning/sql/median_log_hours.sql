-- uses: incident_rows
SELECT median(ln(1 + epoch(closed_at - created_at) / 3600)) AS log_hours
FROM incident_rows
WHERE closed_at >= created_at AND closed_at < '2025-07-01'
