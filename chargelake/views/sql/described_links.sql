-- uses: id_labels
WITH milestones AS (
    SELECT construction__c, read_time(changeover_date_asset_management__c) AS handed_over,
           read_time(installation_power_date__c) AS powered
    FROM operational_controls
    QUALIFY 1 = row_number() OVER (
        PARTITION BY construction__c ORDER BY handed_over NULLS LAST, powered NULLS LAST
    )
)
SELECT l.ativo__c AS asset_id, l.construction__c AS obra_id, c.name AS nome_obra,
       c.stage__c AS fase_obra, c.construction_current_status__c AS estado_obra,
       c.project_manager_team__c AS gestor_obra_id, m.handed_over AS data_passagem_ga,
       m.powered AS data_ligacao_instalacao, p.name AS produto
FROM asset_lines l
LEFT JOIN constructions c ON c.id = l.construction__c AND c.country__c = 'pt_PT'
LEFT JOIN milestones m ON m.construction__c = c.id
LEFT JOIN id_labels p ON p.object_name = 'Product2' AND p.id = c.product2__c
WHERE l.ativo__c IS NOT NULL AND l.construction__c IS NOT NULL
