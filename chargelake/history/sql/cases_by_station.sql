SELECT row_number() OVER (ORDER BY assetid NULLS FIRST, created_at DESC NULLS LAST, id) AS row_no, *
FROM (SELECT id, assetid, status, read_time(createddate) AS created_at FROM service_cases)
