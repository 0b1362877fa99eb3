-- uses: case_versions
SELECT id, modified_at, status, ownerid
FROM case_versions
WHERE modified_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, modified_at ORDER BY change_id DESC NULLS LAST) = 1
