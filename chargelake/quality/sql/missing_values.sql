WITH cells AS (
    SELECT 'service_cases' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM service_cases)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'assets', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM assets)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS n_blank
FROM cells
GROUP BY table_name, column_name
