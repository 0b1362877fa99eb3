-- uses: plug_records
WITH listed AS (
    FROM plug_records
    WHERE equipment__c IS NOT NULL
    QUALIFY response_id = max(response_id) OVER (PARTITION BY equipment__c)
)
SELECT id, equipment__c, plug_id__c, point_id__c, power_kw__c, false AS corrected
FROM plugs ANTI JOIN listed USING (equipment__c)
UNION ALL
SELECT id, equipment__c, plug_id__c, point_id__c, power_kw__c, true
FROM listed WHERE plug_id__c IS NOT NULL
