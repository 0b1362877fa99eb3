SELECT p.id, p.equipment__c AS eq_id, e.controlo_tecnico__c AS ct_id, c.asset__c AS asset_id
FROM plugs p
LEFT JOIN equipment e ON e.id = p.equipment__c
LEFT JOIN technical_controls c ON c.id = e.controlo_tecnico__c
