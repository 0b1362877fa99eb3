-- uses: plug_records
SELECT id, response_id, equipment__c, plug_id__c, point_id__c, power_kw__c, lastmodifieddate
FROM plug_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, record_no DESC) = 1
