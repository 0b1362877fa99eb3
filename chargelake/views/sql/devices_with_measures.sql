SELECT * EXCLUDE (location__c) REPLACE (read_number(potencia_kw__c) AS potencia_kw__c)
FROM equipment
