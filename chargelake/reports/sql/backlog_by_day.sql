-- uses: incident_rows, named_assets
WITH spans AS (
    SELECT a.lote, i.created_at::DATE AS opened,
           if(i.closed_at IS NULL, NULL, greatest(i.closed_at::DATE, opened)) AS closed
    FROM incident_rows i JOIN named_assets a USING (asset_id)
    WHERE i.created_at IS NOT NULL
), days AS (
    SELECT lote, DATE '2018-04-14' + unnest(range(3001))::INT AS calendar_day
    FROM (SELECT DISTINCT lote FROM spans)
)
SELECT d.lote, calendar_day, count(*) FILTER (opened = calendar_day) AS n_opened,
       count(*) FILTER (closed = calendar_day) AS n_closed,
       count(opened) FILTER (closed IS DISTINCT FROM calendar_day) AS n_open
FROM days d
LEFT JOIN spans s ON s.lote IS NOT DISTINCT FROM d.lote
    AND calendar_day BETWEEN opened AND coalesce(closed, DATE '9999-12-31')
GROUP BY d.lote, calendar_day
