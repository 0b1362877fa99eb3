WITH dated AS (
    SELECT date_trunc('month', read_time(createddate))::DATE AS month_start, assetid
    FROM service_cases
    WHERE assetid IS NOT NULL AND month_start IS NOT NULL
)
SELECT month_start, count(*) AS n_cases, count(DISTINCT assetid) AS assets_month, (
    SELECT count(DISTINCT assetid) FROM dated y
    WHERE y.month_start BETWEEN d.month_start - INTERVAL 11 MONTH AND d.month_start
) AS assets_12_months
FROM dated d
GROUP BY month_start
