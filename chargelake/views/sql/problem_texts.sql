SELECT 'Symptom_Catalog__c' AS object_name, id, descricao_do_problema__c AS name FROM service_cases
