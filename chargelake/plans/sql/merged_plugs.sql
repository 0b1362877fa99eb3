-- uses: plug_records
WITH counted AS (
    SELECT id, equipment__c, plug_id__c, point_id__c, power_kw__c
    FROM plug_records
    QUALIFY equipment__c IS NULL OR plug_id__c IS NULL OR 1 = row_number() OVER (
        PARTITION BY equipment__c, plug_id__c ORDER BY response_id DESC, record_no DESC
    )
)
SELECT counted.*, 'updated' AS outcome FROM plugs JOIN counted USING (equipment__c, plug_id__c)
UNION ALL
SELECT *, 'inserted' FROM counted ANTI JOIN plugs USING (equipment__c, plug_id__c)
UNION ALL
SELECT id, equipment__c, plug_id__c, point_id__c, power_kw__c, 'kept'
FROM plugs ANTI JOIN counted USING (equipment__c, plug_id__c)
