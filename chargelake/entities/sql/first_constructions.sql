-- uses: station_constructions
SELECT *, count(DISTINCT obra_id) OVER (PARTITION BY asset_id) AS n_constructions
FROM station_constructions
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY obra_id) = 1
