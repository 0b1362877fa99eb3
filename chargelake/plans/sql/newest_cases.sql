-- uses: described_versions
FROM described_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC NULLS LAST, change_id DESC NULLS LAST
)
