-- uses: symptom_classes
SELECT c.id, s.class AS known_class
FROM service_cases c LEFT JOIN symptom_classes s ON s.id = c.symptom__c
WHERE read_time(createddate) >= '2025-07-01'
