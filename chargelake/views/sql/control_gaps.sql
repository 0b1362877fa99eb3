SELECT id, count(*) FILTER (cell IS NULL)::INT AS n_nulls
FROM (SELECT COLUMNS(*)::VARCHAR FROM technical_controls)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
GROUP BY id
