-- uses: stations
WITH later_stations AS (
    SELECT id AS asset_id, id
    FROM assets_later
    WHERE tipo__c = 'Posto de carregamento'
      AND productfamily = 'Mobilidade Inteligente'
      AND country__c IN ('pt_PT', 'es_ES')
)
SELECT asset_id,
       CASE WHEN e.id IS NULL THEN 'entered' WHEN l.id IS NULL THEN 'left' ELSE 'stayed' END
           AS scope_change
FROM stations e FULL JOIN later_stations l USING (asset_id)
