FROM service_cases WHERE status <> 'FECHADO' AND (custo__c > 100 OR priority = 'Urgente')
