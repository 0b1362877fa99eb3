-- uses: order_rows, station_posts
SELECT case_id, asset_id, custo__c,
       o.created_at::DATE - read_time(installdate)::DATE AS age_days, eq_id, warranty_years__c
FROM order_rows o JOIN stations USING (asset_id) JOIN station_posts USING (asset_id)
WHERE tipo_de_pedido_de_operacao__c = 'Corretiva' AND custo__c > 0
  AND warranty_years__c > 0 AND age_days >= 0 AND age_days < warranty_years__c * 365
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY warranty_years__c DESC, eq_id) = 1
