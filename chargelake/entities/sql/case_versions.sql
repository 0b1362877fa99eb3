SELECT *, read_time(lastmodifieddate) AS modified_at
FROM (FROM service_cases UNION ALL BY NAME FROM case_changes)
