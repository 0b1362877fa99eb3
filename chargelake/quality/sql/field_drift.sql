-- uses: sound_records
WITH fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY object_name) AS n_records FROM sound_records)
), typed AS (
    SELECT *,
           CASE json_type(record, '$."' || field_name || '"')
               WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS kind
    FROM fields
)
SELECT object_name, field_name, count(*) AS n_present, count(*) - count(kind) AS n_null,
       n_records - count(*) AS n_absent,
       coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind), '') AS kinds,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM typed
WHERE field_name <> 'attributes'
GROUP BY object_name, field_name, n_records
