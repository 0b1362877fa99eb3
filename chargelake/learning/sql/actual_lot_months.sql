-- uses: incident_rows, named_assets
SELECT lote, month_start, count(*) FILTER (filed = month_start) AS n_actual,
       count(*) FILTER (filed = month_start - INTERVAL 1 YEAR) AS n_year_before
FROM (
    SELECT lote, date_trunc('month', created_on) AS filed,
           unnest(['2026-03-01', '2026-04-01', '2026-05-01']::DATE[]) AS month_start
    FROM incident_rows JOIN named_assets USING (asset_id)
)
GROUP BY lote, month_start
HAVING min(filed) < '2026-03-01'
