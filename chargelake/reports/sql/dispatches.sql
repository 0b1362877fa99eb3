-- uses: incident_rows, order_rows
SELECT i.case_id, i.priority, count(o.id) AS n_orders,
       count(DISTINCT o.external_service_provider__c) AS n_providers,
       coalesce(sum(o.custo__c), 0) AS order_cost,
       first(o.id ORDER BY o.created_at, o.id) FILTER (o.created_at IS NOT NULL) AS first_order_id,
       epoch(min(o.created_at) - i.created_at) / 3600 AS hours_to_dispatch
FROM incident_rows i LEFT JOIN order_rows o ON o.parentid = i.id
GROUP BY i.case_id, i.priority, i.created_at
