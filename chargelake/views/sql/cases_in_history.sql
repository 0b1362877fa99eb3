SELECT id, create_date__c
FROM service_cases
WHERE read_time(create_date__c)::DATE BETWEEN '2018-04-14' AND '2026-07-01'
