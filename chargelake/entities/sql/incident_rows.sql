-- uses: described_versions
FROM described_versions WHERE is_incident AND change_id IS NULL
