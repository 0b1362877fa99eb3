SELECT id AS obra_id, name AS nome_obra, stage__c AS fase_obra,
       construction_current_status__c AS estado_obra, project_manager_team__c AS gestor_obra_id,
       product2__c AS produto_id, country__c
FROM constructions
