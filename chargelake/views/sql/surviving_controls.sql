-- uses: best_controls
SELECT asset__c AS asset_id, id AS ct_id, source__c AS origem,
       number_of_charging_stations__c AS numero_postos_carregamento
FROM best_controls
