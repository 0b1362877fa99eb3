-- uses: parent_symptoms, named_assets
WITH counts AS (
    SELECT a.lote, date_trunc('month', i.created_on)::DATE AS month_start, p.macro_symptom,
           count(*) AS n_incidents, count(DISTINCT asset_id) AS n_assets
    FROM incident_rows i JOIN named_assets a USING (asset_id) JOIN parent_symptoms p USING (case_id)
    GROUP BY ALL
)
SELECT c.*, c.n_incidents / sum(c.n_incidents) OVER (PARTITION BY c.lote, c.month_start) AS share,
       c.n_incidents - coalesce(b.n_incidents, 0) AS n_change
FROM counts c
LEFT JOIN counts b ON b.lote IS NOT DISTINCT FROM c.lote AND b.macro_symptom = c.macro_symptom
    AND b.month_start = c.month_start - INTERVAL 1 MONTH
