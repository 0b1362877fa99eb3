-- uses: station_constructions
SELECT produto, year(data_ligacao_instalacao)::INT AS power_year,
       count(*) FILTER (once) AS n_constructions, count(DISTINCT asset_id) AS n_assets,
       count(*) FILTER (once AND days IS NULL) AS n_pending,
       count(*) FILTER (once AND days < 0) AS n_negative,
       avg(days) FILTER (once AND days >= 0) AS mean_days, max(days) FILTER (days >= 0) AS max_days
FROM (
    SELECT *, data_passagem_ga::DATE - data_ligacao_instalacao::DATE AS days,
           row_number() OVER (PARTITION BY obra_id) = 1 AS once
    FROM station_constructions
    WHERE data_ligacao_instalacao IS NOT NULL
)
GROUP BY produto, power_year
