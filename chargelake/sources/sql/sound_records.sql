-- uses: response_verdicts
WITH sound AS MATERIALIZED (
    FROM api_responses
    WHERE response_id IN (SELECT response_id FROM response_verdicts WHERE verdict = 'ok')
)
SELECT response_id, object_name, as_utc(fetched_at) AS fetched_at,
       generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM (SELECT *, json_extract(body, '$.records[*]') AS records FROM sound)
