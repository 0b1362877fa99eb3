SELECT 'assets' AS table_name, count(*) AS n_rows FROM assets
UNION ALL SELECT 'service_cases', count(*) FROM service_cases
UNION ALL SELECT 'case_changes', count(*) FROM case_changes
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'technical_controls', count(*) FROM technical_controls
UNION ALL SELECT 'equipment', count(*) FROM equipment
UNION ALL SELECT 'plugs', count(*) FROM plugs
UNION ALL SELECT 'constructions', count(*) FROM constructions
UNION ALL SELECT 'asset_lines', count(*) FROM asset_lines
UNION ALL SELECT 'operational_controls', count(*) FROM operational_controls
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
UNION ALL SELECT 'crm_labels', count(*) FROM crm_labels
