-- uses: rescoped_cases
FROM (
    FROM rescoped_cases
    UNION ALL FROM qualifying_versions WHERE is_newest AND scope_change = 'entered'
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY is_newest DESC) = 1
