SELECT DISTINCT id, lastmodifieddate, status, ownerid FROM case_changes
