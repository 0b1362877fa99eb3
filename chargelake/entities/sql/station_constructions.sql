-- uses: described_links, stations
FROM described_links WHERE asset_id IN (SELECT id FROM stations)
