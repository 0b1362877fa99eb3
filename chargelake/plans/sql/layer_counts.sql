-- uses: incident_rows, order_rows, station_constructions, station_plugs
WITH built AS (
    SELECT 'ativos' AS table_name, asset_id AS key, asset_id FROM stations
    UNION ALL SELECT 'empresa', asset_id, asset_id FROM stations
    UNION ALL SELECT 'eventos', case_id, asset_id FROM incident_rows
    UNION ALL SELECT 'sintomas_eventos_pai', case_id, NULL FROM incident_rows
    UNION ALL SELECT 'pedidos_operacao', case_id, asset_id FROM order_rows
    UNION ALL SELECT 'obra', asset_id || '/' || obra_id, asset_id FROM station_constructions
    UNION ALL SELECT 'ct_me', ct_id, asset_id FROM station_controls
    UNION ALL SELECT 'equipamentos_me', eq_id, asset_id FROM station_posts
    UNION ALL SELECT 'tomadas_me', componente_eq_id, asset_id FROM station_plugs
), counted AS (
    SELECT table_name, count(*) AS n_rows, count(DISTINCT key) AS n_keys,
           nullif(count(DISTINCT asset_id), 0) AS n_assets
    FROM built
    GROUP BY table_name
), expected AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, table_name
    FROM unnest([
        'ativos', 'empresa', 'eventos', 'sintomas_eventos_pai', 'pedidos_operacao', 'obra',
        'ct_me', 'equipamentos_me', 'tomadas_me'
    ]) AS tables(table_name)
)
SELECT layer, table_name, if(layer = 'bronze', n_rows, n_keys) AS n_rows, n_assets
FROM expected LEFT JOIN counted USING (table_name)
