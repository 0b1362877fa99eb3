-- uses: stations, id_labels, district_lots
WITH located AS (
    SELECT s.*, coalesce(d.name, 'NA') AS district_name
    FROM stations s
    LEFT JOIN id_labels d ON d.object_name = 'Distrito__c' AND d.id = s.district__c
)
SELECT s.*, place_name(district_name) AS district_normalizado, l.lote,
       coalesce(i.name, 'NA') AS installator_pse_name, coalesce(o.name, 'NA') AS om_pse_name,
       coalesce(u.name, 'NA') AS asset_manager_name
FROM located s
LEFT JOIN district_lots l ON l.district = place_name(district_name)
LEFT JOIN accounts i ON i.id = s.installator_pse__c
LEFT JOIN accounts o ON o.id = s.om_pse__c
LEFT JOIN id_labels u ON u.object_name = 'User' AND u.id = s.asset_manager__c
