SELECT controlo_tecnico__c, count(*) AS n_devices, count(DISTINCT id_mobi_e__c) AS n_station_ids
FROM equipment
GROUP BY controlo_tecnico__c
