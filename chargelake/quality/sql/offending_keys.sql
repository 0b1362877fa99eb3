-- uses: held_cases
SELECT 'negative_days' AS check_name, table_name, case_id AS row_key, 1::BIGINT AS n_rows,
       days_task_owner, NULL::VARCHAR AS missing_id
FROM held_cases WHERE days_task_owner < 0
UNION ALL
SELECT 'incident_orphans', table_name, case_id, 1, NULL, asset_id
FROM incident_rows WHERE scope_change = 'left'
UNION ALL
SELECT 'work_order_orphans', o.table_name, o.case_id, 1, NULL, o.parentid
FROM order_rows o ANTI JOIN incident_rows i ON i.case_id = o.parentid
UNION ALL
SELECT 'company_null_name', 'empresa', asset_id, 1, NULL, NULL
FROM scope_changes JOIN assets_later a ON a.id = asset_id
LEFT JOIN accounts c ON c.id = a.accountid
WHERE scope_change <> 'left' AND c.name IS NULL
