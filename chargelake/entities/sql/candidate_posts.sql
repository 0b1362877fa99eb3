-- uses: charging_posts, station_controls
WITH counted AS (
    SELECT e.id AS eq_id, c.asset_id, c.ct_id, c.origem, c.name AS name_x,
           c.latitude AS latitude_x, c.longitude AS longitude_x, e.name AS name_y,
           e.latitude AS latitude_y, e.longitude AS longitude_y, e.id_mobi_e__c,
           e.brand_and_model_name__c, e.serial_number__c, e.potencia_kw__c, e.n_plugs__c,
           e.warranty_years__c, e.observations__c, station_id_in(a.name) AS name_station_id,
           count(*) OVER station AS n_posts, min(e.id) OVER station AS first_id,
           count(DISTINCT e.id_mobi_e__c) OVER station AS n_station_ids
    FROM charging_posts e
    JOIN station_controls c ON c.ct_id = e.controlo_tecnico__c
    JOIN assets a ON a.id = c.asset_id
    WINDOW station AS (PARTITION BY c.asset_id)
)
SELECT * EXCLUDE (n_posts, first_id, n_station_ids),
       CASE WHEN n_posts = 1 THEN true
            WHEN n_station_ids = 1 THEN eq_id = first_id
            ELSE coalesce(id_mobi_e__c = name_station_id, false) END AS kept
FROM counted
