SELECT c.id AS ct_id, e.id AS id_y, e.name AS name_y, e.createddate AS createddate_y,
       c.id AS id_x, c.name AS name_x, c.createddate AS createddate_x, c.asset__c
FROM equipment e JOIN technical_controls c ON c.id = e.controlo_tecnico__c
