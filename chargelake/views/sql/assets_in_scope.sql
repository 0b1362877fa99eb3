-- uses: stations
FROM stations
