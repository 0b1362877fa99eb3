-- uses: named_assets, companies, station_plugs, incident_rows, order_rows
SELECT a.asset_id, a.lote, e.nome_empresa, c.ct_id,
       (SELECT count(*) FROM station_posts x WHERE x.asset_id = a.asset_id) AS n_posts,
       (SELECT count(*) FROM station_plugs x WHERE x.asset_id = a.asset_id) AS n_plugs,
       (SELECT coalesce(sum(power_kw__c), 0) FROM station_plugs x WHERE x.asset_id = a.asset_id)
           AS power_kw,
       (SELECT count(DISTINCT x.construction__c) FROM asset_lines x WHERE ativo__c = a.asset_id)
           AS n_constructions,
       (SELECT count(*) FROM incident_rows x WHERE x.asset_id = a.asset_id) AS n_incidents,
       (SELECT count(*) FROM incident_rows x
        WHERE x.asset_id = a.asset_id AND NOT is_finished(x.status)) AS n_open_incidents,
       (SELECT count(*) FROM order_rows x WHERE x.asset_id = a.asset_id) AS n_work_orders,
       (SELECT coalesce(sum(custo__c), 0) FROM order_rows x WHERE x.asset_id = a.asset_id)
           AS order_cost,
       (SELECT max(created_at) FROM incident_rows x WHERE x.asset_id = a.asset_id)
           AS last_incident_at
FROM named_assets a
JOIN companies e ON e.asset_id = a.asset_id
LEFT JOIN station_controls c ON c.asset_id = a.asset_id
