SELECT *, coalesce(location__latitude__s, location__c.latitude) AS latitude,
       coalesce(location__longitude__s, location__c.longitude) AS longitude
FROM equipment
WHERE equipment_type__c = 'Charging_Post'
