-- uses: named_assets, task_owners, companies
SELECT 'asset_total' AS check_name, NULL::VARCHAR AS group_value, count(*) AS n FROM named_assets
UNION ALL SELECT 'asset_duplicates', NULL, count(*)
FROM (SELECT 1 FROM named_assets GROUP BY asset_id HAVING count(*) > 1)
UNION ALL SELECT 'work_order_duplicates', NULL, count(*)
FROM (SELECT 1 FROM order_rows GROUP BY case_id HAVING count(*) > 1)
UNION ALL SELECT 'negative_days', NULL, count(*) FROM task_owners WHERE days_task_owner < 0
UNION ALL SELECT 'incident_null_asset', NULL, count(*) FROM task_owners WHERE asset_id IS NULL
UNION ALL SELECT 'company_null_name', NULL, count(*) FROM companies WHERE nome_empresa IS NULL
UNION ALL SELECT 'incident_orphans', NULL, count(*)
FROM task_owners ANTI JOIN named_assets USING (asset_id)
UNION ALL SELECT 'work_order_orphans', NULL, count(*)
FROM order_rows o ANTI JOIN task_owners t ON t.case_id = o.parentid
UNION ALL SELECT 'assets_by_country', country__c, count(*) FROM named_assets GROUP BY country__c
UNION ALL SELECT 'assets_by_lot', lote::VARCHAR, count(*) FROM named_assets GROUP BY lote
UNION ALL SELECT 'work_orders_by_status', status, count(*) FROM order_rows GROUP BY status
