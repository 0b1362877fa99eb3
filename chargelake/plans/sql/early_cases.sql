-- What is stored once the first three batches have been loaded.
-- uses: qualifying_versions
FROM qualifying_versions
WHERE scope_change <> 'entered' AND (change_id IS NULL OR was_newest AND modified_at >= first_mark)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY was_newest DESC) = 1
