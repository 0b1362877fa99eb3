SELECT ativo__c AS asset_id, construction__c AS obra_id
FROM asset_lines
WHERE ativo__c IS NOT NULL AND construction__c IS NOT NULL
