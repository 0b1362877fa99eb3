WITH gaps AS (
    SELECT id, count(*) FILTER (cell IS NULL)::INT AS n_nulls
    FROM (
        SELECT COLUMNS(* EXCLUDE (location__c))::VARCHAR, location__c.latitude::VARCHAR AS lat,
               location__c.longitude::VARCHAR AS lon
        FROM equipment
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    GROUP BY id
)
SELECT id_mobi_e__c, id, serial_number__c, brand_and_model_name__c, n_nulls,
       count(*) OVER (PARTITION BY id_mobi_e__c) AS n_candidates
FROM equipment JOIN gaps USING (id)
WHERE id_mobi_e__c IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_mobi_e__c ORDER BY n_nulls, id) = 1
