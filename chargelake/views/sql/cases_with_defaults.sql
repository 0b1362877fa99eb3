SELECT id, coalesce(origin, 'NA') AS origin, coalesce(priority, 'NA') AS priority,
       coalesce(custo__c, 0) AS custo__c
FROM service_cases
