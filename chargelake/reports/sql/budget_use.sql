-- uses: order_rows
SELECT asset_id, year(o.created_at)::INT AS created_year, count(*) AS n_orders,
       coalesce(sum(custo__c), 0) AS cost, coalesce(sum(valor__c), 0) AS billed,
       sum(cost) OVER (PARTITION BY asset_id ORDER BY created_year) AS cost_to_date,
       CASE WHEN cost_om_expected__c > 0 THEN cost / cost_om_expected__c END AS budget_use
FROM order_rows o JOIN stations USING (asset_id)
WHERE o.created_at IS NOT NULL AND o.status IS DISTINCT FROM 'CANCELADO'
GROUP BY asset_id, created_year, cost_om_expected__c
