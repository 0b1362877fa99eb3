-- uses: stations
SELECT installator_pse__c AS account_id FROM stations WHERE installator_pse__c IS NOT NULL
UNION
SELECT om_pse__c FROM stations WHERE om_pse__c IS NOT NULL
