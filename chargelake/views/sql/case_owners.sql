-- uses: described_versions
SELECT id, ownerid, owner_name FROM described_versions WHERE change_id IS NULL
