-- uses: qualifying_versions
FROM qualifying_versions
WHERE change_id IS NULL AND scope_change <> 'entered'
   OR is_newest AND modified_at >= first_mark AND scope_change <> 'left'
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY is_newest DESC) = 1
