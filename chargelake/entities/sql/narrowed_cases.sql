-- uses: incident_rows, order_rows
SELECT entity, case_id, asset_id, origin, status, create_date__c, lastmodifieddate
FROM (
    SELECT 'incident' AS entity, * FROM incident_rows WHERE origin IN ('Telefone', 'Email')
    UNION ALL
    SELECT 'work_order', * FROM order_rows WHERE status IN ('FECHADO', 'RESOLVIDO')
)
WHERE created_on BETWEEN '2024-01-01' AND '2025-12-31' AND modified_at >= '2024-07-01'
