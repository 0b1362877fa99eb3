-- uses: described_versions
FROM described_versions WHERE is_order AND change_id IS NULL
