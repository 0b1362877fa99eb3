-- uses: incident_rows, station_posts
WITH serving AS (
    SELECT asset_id, lower(trim(p.brand_and_model_name__c, ' ')) AS model,
           greatest(read_time(installdate)::DATE, DATE '2018-04-14') AS since
    FROM stations JOIN station_posts p USING (asset_id)
    WHERE read_time(installdate) < '2026-07-01'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY p.eq_id) = 1
)
SELECT model, count(*) AS n_assets, sum(DATE '2026-07-01' - since)::BIGINT AS service_days,
       sum((
           SELECT count(*) FROM incident_rows i
           WHERE i.asset_id = s.asset_id AND i.created_on BETWEEN since AND '2026-06-30'
       ))::BIGINT AS n_incidents,
       sum((
           SELECT count(*) FROM incident_rows i
           WHERE i.asset_id = s.asset_id AND i.created_on BETWEEN since AND '2026-06-30'
       ))::DOUBLE * 365.25 / service_days AS incidents_per_year
FROM serving s
GROUP BY model
