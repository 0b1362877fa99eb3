SELECT id, change_id, status, lastmodifieddate
FROM case_changes
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY read_time(lastmodifieddate) DESC NULLS LAST, change_id DESC
)
