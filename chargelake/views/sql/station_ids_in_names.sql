SELECT id, name, station_id_in(name) AS station_id FROM assets
