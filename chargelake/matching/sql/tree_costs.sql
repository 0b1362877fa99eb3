-- uses: case_ancestors
SELECT ancestor AS id, count(*) - 1 AS n_descendants,
       count(*) FILTER (c.id <> ancestor AND c.type = 'PEDIDO_OPERACAO') AS n_orders,
       sum(coalesce(c.custo__c, 0)) AS total_cost
FROM case_ancestors a JOIN service_cases c ON c.id = a.id
GROUP BY ancestor
HAVING count(*) > 1
