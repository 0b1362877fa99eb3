-- uses: id_labels
WITH kinds(column_name, object_name) AS (
    VALUES ('recordtypeid', 'RecordType'), ('ownerid', 'User'), ('ownerid', 'Group'),
           ('technical_contact_pse__c', 'Contact'), ('symptom__c', 'Symptom_Catalog__c'),
           ('incident_reason__c', 'Incident_Catalog__c')
), used AS (
    SELECT column_name, key AS id
    FROM service_cases
    UNPIVOT (key FOR column_name IN (
        recordtypeid, ownerid, technical_contact_pse__c, symptom__c, incident_reason__c
    ))
)
SELECT column_name, id, count(*) AS n_cases
FROM used ANTI JOIN (FROM id_labels JOIN kinds USING (object_name)) USING (column_name, id)
GROUP BY column_name, id
