WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_responses
), counted AS (
    SELECT *,
           json_type(doc, '$.totalSize') IN ('BIGINT', 'UBIGINT')
               AND json_type(doc, '$.records') = 'ARRAY' AS is_answer,
           CASE WHEN is_answer THEN (doc ->> 'totalSize')::BIGINT END AS total_size,
           CASE WHEN is_answer THEN json_array_length(doc, '$.records')::BIGINT END AS n_records
    FROM parsed
)
SELECT response_id, object_name,
       CASE WHEN coalesce(body, '') = '' THEN 'missing'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN total_size IS NULL THEN 'error'
            WHEN total_size <> n_records THEN 'incomplete'
            WHEN total_size = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       total_size, n_records
FROM counted
