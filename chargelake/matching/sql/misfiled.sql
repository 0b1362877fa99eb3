SELECT c.id, c.assetid, station_id, count(*) AS n_candidates, min(a.id) AS suggested_asset_id
FROM (SELECT id, assetid, station_id_in(subject) AS station_id FROM service_cases) c
JOIN (SELECT id, station_id_in(name) AS station_id FROM assets) a USING (station_id)
GROUP BY c.id, c.assetid, station_id
HAVING count(*) FILTER (a.id = c.assetid) = 0
