WITH latest AS (
    FROM case_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY read_time(lastmodifieddate) DESC NULLS LAST, change_id DESC
    )
), cells AS (
    SELECT id, change_id, field_name, cell
    FROM (FROM service_cases UNION ALL BY NAME FROM latest)
    UNPIVOT INCLUDE NULLS (cell FOR field_name IN (
        assetid, parentid, recordtypeid, status, priority, ownerid, external_service_provider__c,
        technical_contact_pse__c, symptom__c, closeddate
    ))
)
SELECT id, field_name, stored.cell AS old_value, changed.cell AS new_value
FROM cells stored JOIN cells changed USING (id, field_name)
WHERE stored.change_id IS NULL AND changed.change_id IS NOT NULL
  AND old_value IS DISTINCT FROM new_value
