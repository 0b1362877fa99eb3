-- uses: sound_records
SELECT * REPLACE (read_time(lastmodifieddate) AS lastmodifieddate)
FROM (
    SELECT response_id, record_no, record ->> 'Id' AS id,
           record ->> 'Equipment__c' AS equipment__c, record ->> 'Plug_ID__c' AS plug_id__c,
           record ->> 'Point_ID__c' AS point_id__c,
           try_cast(record ->> 'Power_kW__c' AS DOUBLE) AS power_kw__c,
           record ->> 'LastModifiedDate' AS lastmodifieddate
    FROM sound_records
    WHERE object_name = 'Plug__c'
)
