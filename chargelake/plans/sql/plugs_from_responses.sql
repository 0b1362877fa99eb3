-- uses: sound_records
SELECT record ->> 'Id' AS id, record ->> 'Name' AS name, record ->> 'Equipment__c' AS equipment__c,
       record ->> 'Plug_ID__c' AS plug_id__c, record ->> 'Point_ID__c' AS point_id__c,
       record ->> 'Connector_Type__c' AS connector_type__c,
       record ->> 'Component_Type__c' AS component_type__c,
       try_cast(record ->> 'Power_kW__c' AS DOUBLE) AS power_kw__c,
       record ->> 'LastModifiedDate' AS lastmodifieddate
FROM sound_records
WHERE object_name = 'Plug__c' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, record_no DESC) = 1
