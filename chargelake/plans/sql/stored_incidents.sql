-- uses: loaded_versions
FROM loaded_versions
WHERE is_incident
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id NULLS LAST) = 1
