-- uses: incident_rows, symptom_classes
SELECT i.case_id, i.parentid AS parent_case_id, coalesce(s.name, '') AS symptom_name,
       r.name AS incident_reason_name, coalesce(s.class, 'outro') AS macro_symptom
FROM incident_rows i
LEFT JOIN service_cases p ON p.id = i.parentid
LEFT JOIN symptom_classes s ON s.id = p.symptom__c
LEFT JOIN id_labels r ON r.object_name = 'Incident_Catalog__c' AND r.id = p.incident_reason__c
