-- uses: case_versions
SELECT id, assetid, status, ownerid, modified_at AS since
FROM case_versions
WHERE change_id IS NULL OR modified_at < '2026-06-03'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, change_id DESC NULLS LAST) = 1
