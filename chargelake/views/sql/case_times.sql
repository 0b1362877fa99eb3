SELECT id, createddate, read_time(createddate) AS created_at, closeddate,
       read_time(closeddate) AS closed_at
FROM service_cases
