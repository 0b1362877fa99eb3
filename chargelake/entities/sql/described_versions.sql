-- uses: case_versions, stations, id_labels
SELECT c.*, c.id AS case_id, c.assetid AS asset_id, r.name AS tipo_solicitacao,
       read_time(c.createddate) AS created_at, read_time(c.closeddate) AS closed_at,
       read_time(c.create_date__c)::DATE AS created_on,
       coalesce(p.name, 'NA') AS pse, coalesce(y.name, '') AS sintoma,
       coalesce(u.name, g.name, 'NA') AS owner_name, coalesce(t.name, 'NA') AS contact_name,
       if(contact_name = 'NA' OR is_finished(c.status), owner_name, contact_name) AS party,
       coalesce(s.id IS NOT NULL AND r.name = 'Evento'
                AND created_on BETWEEN '2018-04-14' AND '2026-07-01', false) AS is_incident,
       coalesce(s.id IS NOT NULL AND c.type = 'PEDIDO_OPERACAO', false) AS is_order
FROM case_versions c
LEFT JOIN stations s ON s.id = c.assetid
LEFT JOIN accounts p ON p.id = c.external_service_provider__c
LEFT JOIN id_labels r ON r.object_name = 'RecordType' AND r.id = c.recordtypeid
LEFT JOIN id_labels y ON y.object_name = 'Symptom_Catalog__c' AND y.id = c.symptom__c
LEFT JOIN id_labels u ON u.object_name = 'User' AND u.id = c.ownerid
LEFT JOIN id_labels g ON g.object_name = 'Group' AND g.id = c.ownerid
LEFT JOIN id_labels t ON t.object_name = 'Contact' AND t.id = c.technical_contact_pse__c
