-- uses: case_ancestors, id_labels
WITH roots AS (
    SELECT c.id, coalesce(l.name, '') AS symptom
    FROM service_cases c
    ANTI JOIN service_cases p ON p.id = c.parentid
    LEFT JOIN id_labels l ON l.object_name = 'Symptom_Catalog__c' AND l.id = c.symptom__c
)
SELECT a.id, max(r.id) AS root_id, if(root_id IS NULL, NULL, count(*) - 1)::INT AS depth,
       max(r.symptom) AS root_symptom, root_id IS NULL AS looped
FROM case_ancestors a LEFT JOIN roots r ON r.id = a.ancestor
GROUP BY a.id
