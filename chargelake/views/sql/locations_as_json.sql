SELECT id, to_json(localizacao__c)::VARCHAR AS localizacao__c FROM technical_controls
