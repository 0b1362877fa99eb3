SELECT a.id, a.installator_pse__c, a.om_pse__c, coalesce(i.name, 'NA') AS installator_pse_name,
       coalesce(o.name, 'NA') AS om_pse_name
FROM assets a
LEFT JOIN accounts i ON i.id = a.installator_pse__c
LEFT JOIN accounts o ON o.id = a.om_pse__c
