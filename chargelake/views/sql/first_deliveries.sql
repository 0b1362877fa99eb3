SELECT DISTINCT id, change_id, status, lastmodifieddate
FROM case_changes
WHERE change_id IN (SELECT min(change_id) FROM case_changes GROUP BY id)
