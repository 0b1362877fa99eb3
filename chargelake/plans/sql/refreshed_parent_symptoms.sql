-- uses: stored_incidents, symptom_classes
WITH latest AS (
    FROM loaded_versions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id NULLS LAST) = 1
)
SELECT c.case_id, c.parentid AS parent_case_id, coalesce(s.name, '') AS symptom_name,
       r.name AS incident_reason_name, coalesce(s.class, 'outro') AS macro_symptom
FROM latest c
LEFT JOIN latest p ON p.id = c.parentid
LEFT JOIN symptom_classes s ON s.id = p.symptom__c
LEFT JOIN id_labels r ON r.object_name = 'Incident_Catalog__c' AND r.id = p.incident_reason__c
WHERE c.id IN (SELECT id FROM stored_incidents)
