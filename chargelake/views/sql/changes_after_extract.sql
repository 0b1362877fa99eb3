SELECT change_id, batch_no, id, lastmodifieddate
FROM case_changes
WHERE read_time(lastmodifieddate) >= (SELECT max(read_time(lastmodifieddate)) FROM service_cases)
