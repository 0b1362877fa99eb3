-- uses: incident_rows, order_rows
WITH visits AS (
    SELECT id, asset_id, external_service_provider__c AS provider_id,
           read_time(data_de_intervencao__c) AS visited_at
    FROM order_rows
    WHERE tipo_de_pedido_de_operacao__c = 'Preventiva'
)
SELECT i.case_id, i.asset_id, v.id AS visit_id, v.visited_at, v.provider_id,
       i.created_at::DATE - v.visited_at::DATE AS days_since
FROM incident_rows i
LEFT JOIN visits v ON v.asset_id = i.asset_id AND v.visited_at <= i.created_at
QUALIFY row_number() OVER (PARTITION BY i.case_id ORDER BY v.visited_at DESC, v.id) = 1
