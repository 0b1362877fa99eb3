SELECT 'partial' AS key_mode, ativo__c, min(construction__c) AS construction__c
FROM asset_lines
GROUP BY ativo__c
UNION
SELECT 'none', ativo__c, construction__c FROM asset_lines
