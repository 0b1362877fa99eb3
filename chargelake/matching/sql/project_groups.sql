WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT ativo__c AS asset_id, construction__c AS project,
           min(ativo__c) OVER (PARTITION BY construction__c) AS first_asset
    FROM asset_lines
    WHERE ativo__c IS NOT NULL AND construction__c IS NOT NULL
), steps AS MATERIALIZED (
    SELECT asset_id, first_asset AS other FROM links UNION SELECT first_asset, asset_id FROM links
), reached(origin, asset_id) AS (
    SELECT first_asset, first_asset FROM links
    UNION
    SELECT origin, other FROM reached JOIN steps USING (asset_id) WHERE other > origin
), grouped AS (
    SELECT asset_id, min(origin) AS group_id FROM reached GROUP BY asset_id
), sizes AS (
    SELECT group_id, count(DISTINCT asset_id) AS n_assets,
           count(DISTINCT project) AS n_constructions
    FROM grouped JOIN links USING (asset_id)
    GROUP BY group_id
)
SELECT asset_id, group_id, n_assets, n_constructions FROM grouped JOIN sizes USING (group_id)
