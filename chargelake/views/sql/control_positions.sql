SELECT id, asset__c, localizacao__c.latitude AS latitude, localizacao__c.longitude AS longitude
FROM technical_controls
