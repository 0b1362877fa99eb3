SELECT column_name, key_value, count(*) AS n, (SELECT count(*) FROM service_cases) AS n_rows
FROM service_cases
UNPIVOT (key_value FOR column_name IN (
    assetid, accountid, parentid, ownerid, external_service_provider__c
))
GROUP BY column_name, key_value
