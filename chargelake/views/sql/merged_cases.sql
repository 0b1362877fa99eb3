-- uses: case_versions
SELECT id, status, ownerid, lastmodifieddate,
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN id IN (SELECT id FROM service_cases) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM case_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY change_id IS NULL, modified_at DESC NULLS LAST, change_id DESC
)
