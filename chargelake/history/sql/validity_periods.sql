-- uses: timed_versions
WITH starts AS (
    FROM timed_versions
    WINDOW timeline AS (PARTITION BY id ORDER BY modified_at)
    QUALIFY row_number() OVER timeline = 1
         OR status IS DISTINCT FROM lag(status) OVER timeline
         OR ownerid IS DISTINCT FROM lag(ownerid) OVER timeline
)
SELECT id, row_number() OVER periods::INT AS version_no, status, ownerid,
       modified_at AS valid_from, lead(modified_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY id ORDER BY modified_at)
