-- uses: held_cases
SELECT table_name, case_id, asset_id, status, modified_at AS lastmodifieddate, holder,
       scope_change, true AS stored
FROM held_cases
UNION ALL
SELECT table_name, case_id, asset_id, status, modified_at, NULL, scope_change, false
FROM qualifying_versions ANTI JOIN held_cases USING (table_name, case_id)
WHERE is_newest AND scope_change = 'entered'
