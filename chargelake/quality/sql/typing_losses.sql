WITH cells AS (
    SELECT 'assets' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM assets)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'service_cases', * FROM (SELECT COLUMNS(*)::VARCHAR FROM service_cases)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'technical_controls', * FROM (SELECT COLUMNS(*)::VARCHAR FROM technical_controls)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'equipment', * FROM (SELECT COLUMNS(*)::VARCHAR FROM equipment)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'plugs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM plugs)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_no,
           if(data_type IN ('DOUBLE', 'BIGINT', 'BOOLEAN'), lower(data_type), 'string')
               AS bronze_type,
           CASE WHEN regexp_matches(column_name, 'date|^data_') THEN 'timestamp'
                WHEN column_name IN ('intervention_duration__c', 'potencia_kw__c') THEN 'double'
                ELSE bronze_type END AS silver_type
    FROM information_schema.columns
    WHERE table_name IN ('assets', 'service_cases', 'technical_controls', 'equipment', 'plugs')
)
SELECT typed.*, count(cell) AS n_values,
       count(cell) FILTER (
           silver_type <> bronze_type
           AND if(silver_type = 'double', read_number(cell) IS NULL, read_time(cell) IS NULL)
       ) AS n_lost
FROM typed LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
