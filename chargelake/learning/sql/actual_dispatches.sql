-- uses: incident_rows, order_rows
SELECT case_id, EXISTS (FROM order_rows o WHERE o.parentid = i.id) AS dispatched
FROM incident_rows i
WHERE created_at >= '2025-07-01'
