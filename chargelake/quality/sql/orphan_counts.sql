WITH links AS (
    SELECT 'service_cases.assetid' AS link_name, assetid AS key,
           key IN (SELECT id FROM assets) AS found FROM service_cases
    UNION ALL SELECT 'technical_controls.asset__c', asset__c,
           asset__c IN (SELECT id FROM assets) FROM technical_controls
    UNION ALL SELECT 'asset_lines.ativo__c', ativo__c,
           ativo__c IN (SELECT id FROM assets) FROM asset_lines
    UNION ALL SELECT 'service_cases.parentid', parentid,
           parentid IN (SELECT id FROM service_cases) FROM service_cases
    UNION ALL SELECT 'assets.accountid', accountid,
           accountid IN (SELECT id FROM accounts) FROM assets
    UNION ALL SELECT 'equipment.controlo_tecnico__c', controlo_tecnico__c,
           controlo_tecnico__c IN (SELECT id FROM technical_controls) FROM equipment
    UNION ALL SELECT 'plugs.equipment__c', equipment__c,
           equipment__c IN (SELECT id FROM equipment) FROM plugs
    UNION ALL SELECT 'asset_lines.construction__c', construction__c,
           construction__c IN (SELECT id FROM constructions) FROM asset_lines
    UNION ALL SELECT 'operational_controls.construction__c', construction__c,
           construction__c IN (SELECT id FROM constructions) FROM operational_controls
)
SELECT link_name, count(*) AS n_children, count(*) FILTER (found IS NOT TRUE) AS n_orphans,
       count(*) FILTER (key IS NULL) AS n_null,
       count(DISTINCT key) FILTER (NOT found) AS n_missing_parents
FROM links
GROUP BY link_name
