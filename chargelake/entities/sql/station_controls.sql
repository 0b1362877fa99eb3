-- uses: best_controls, stations
SELECT asset__c AS asset_id, id AS ct_id, source__c AS origem,
       number_of_charging_stations__c AS numero_postos_carregamento,
       localizacao__c.latitude AS latitude, localizacao__c.longitude AS longitude,
       * EXCLUDE (localizacao__c)
FROM best_controls
WHERE asset__c IN (SELECT id FROM stations)
