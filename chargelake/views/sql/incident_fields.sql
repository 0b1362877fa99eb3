SELECT * EXCLUDE (
    parentid, accountid, technical_contact_pse__c, tipo_de_pedido_de_operacao__c, valor__c,
    intervention_duration__c, data_de_agendamento__c
)
FROM service_cases
