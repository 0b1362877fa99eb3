-- uses: early_cases
FROM (
    FROM early_cases
    UNION ALL FROM qualifying_versions
    WHERE scope_change <> 'entered' AND is_newest AND modified_at >= second_mark - INTERVAL 7 DAY
)
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY is_newest DESC) = 1
