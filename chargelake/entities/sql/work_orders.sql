-- uses: order_rows
SELECT case_id, asset_id, id, casenumber, assetid, parentid, accountid, type, status, origin,
       priority, ownerid, external_service_provider__c, technical_contact_pse__c, subject,
       descricao_do_problema__c, descricao_da_solucao__c, tipo_de_pedido_de_operacao__c, custo__c,
       valor__c, intervention_duration__c, create_date__c, closeddate, closed_date__c,
       data_de_agendamento__c, data_de_intervencao__c, lastmodifieddate,
       createddate AS wo_createddate, pse, owner_name AS po_owner,
       contact_name AS technical_contact_pse_name, party AS pse_o_m
FROM order_rows
