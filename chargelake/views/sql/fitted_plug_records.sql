-- uses: sound_records
SELECT record ->> 'Id' AS id, record ->> 'Name' AS name, record ->> 'Equipment__c' AS equipment__c,
       record ->> 'Plug_ID__c' AS plug_id__c, record ->> 'Point_ID__c' AS point_id__c,
       record ->> 'Connector_Type__c' AS connector_type__c, NULL::VARCHAR AS current_type__c,
       try_cast(record ->> 'Power_kW__c' AS DOUBLE) AS power_kw__c, NULL::VARCHAR AS createddate,
       record ->> 'LastModifiedDate' AS lastmodifieddate
FROM sound_records
WHERE object_name = 'Plug__c'
