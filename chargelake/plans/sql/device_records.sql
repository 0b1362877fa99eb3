-- uses: sound_records
SELECT * REPLACE (read_time(lastmodifieddate) AS lastmodifieddate)
FROM (
    SELECT response_id, record_no, record ->> 'Id' AS id,
           record ->> 'Controlo_Tecnico__c' AS controlo_tecnico__c,
           record ->> 'Equipment_Type__c' AS equipment_type__c,
           record ->> 'ID_Mobi_E__c' AS id_mobi_e__c,
           try_cast(record ->> 'N_Plugs__c' AS DOUBLE) AS n_plugs__c,
           try_cast(record ->> 'Warranty_years__c' AS DOUBLE) AS warranty_years__c,
           try_cast(record ->> '$.Location__c.latitude' AS DOUBLE) AS latitude,
           try_cast(record ->> '$.Location__c.longitude' AS DOUBLE) AS longitude,
           record ->> 'LastModifiedDate' AS lastmodifieddate
    FROM sound_records
    WHERE object_name = 'Equipment__c'
)
