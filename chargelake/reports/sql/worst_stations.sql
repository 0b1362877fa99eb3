-- uses: incident_rows, named_assets
SELECT a.lote,
       row_number() OVER (PARTITION BY a.lote ORDER BY count(*) DESC, asset_id)::INT AS rank_no,
       asset_id, a.name, count(*) AS n_incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY a.lote) AS share
FROM incident_rows i JOIN named_assets a USING (asset_id)
WHERE i.created_on >= '2025-07-01'
GROUP BY a.lote, asset_id, a.name
QUALIFY rank_no <= 10
