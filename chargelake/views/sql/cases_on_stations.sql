-- uses: stations
SELECT id, assetid AS asset_id, type, status
FROM service_cases
WHERE assetid IN (SELECT id FROM stations)
