-- uses: order_rows
SELECT external_service_provider__c AS provider_id, year(created_at)::INT AS created_year, pse,
       count(*) AS n_orders, coalesce(sum(custo__c), 0) AS total_cost,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_cont(hours, 0.9) FILTER (hours >= 0) AS p90_hours,
       avg((read_time(data_de_intervencao__c)::DATE
            <= read_time(data_de_agendamento__c)::DATE)::INT) AS on_time_share
FROM (SELECT *, epoch(closed_at - created_at) / 3600 AS hours FROM order_rows)
GROUP BY provider_id, created_year, pse
