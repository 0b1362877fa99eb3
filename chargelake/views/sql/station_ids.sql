-- uses: stations
SELECT DISTINCT asset_id FROM stations
