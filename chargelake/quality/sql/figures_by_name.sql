-- uses: layer_counts, stored_incidents, stored_orders
WITH cases AS (
    SELECT 1 AS run_no, unnest(['eventos', 'sintomas_eventos_pai']) AS table_name, *
    FROM incident_rows
    UNION ALL SELECT 2, unnest(['eventos', 'sintomas_eventos_pai']), * FROM stored_incidents
    UNION ALL SELECT 1, 'pedidos_operacao', * FROM order_rows
    UNION ALL SELECT 2, 'pedidos_operacao', * FROM stored_orders
), figures AS (
    SELECT run_no, table_name, count(*) AS n_cases,
           count(*) FILTER (NOT is_finished(status)) AS n_open, max(modified_at) AS last_modified
    FROM cases
    GROUP BY ALL
)
SELECT run_no, l.layer, table_name, coalesce(n_cases, l.n_rows) AS n_rows,
       coalesce(n_cases, g.n_rows) AS n_keys,
       if(table_name = 'sintomas_eventos_pai', NULL, n_open) AS n_open,
       if(table_name = 'sintomas_eventos_pai', NULL, last_modified) AS last_modified
FROM (SELECT unnest([1, 2]) AS run_no, * FROM layer_counts) l
JOIN (FROM layer_counts WHERE layer = 'gold') g USING (table_name)
LEFT JOIN figures USING (run_no, table_name)
