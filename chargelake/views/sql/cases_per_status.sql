SELECT type, status, count(*) AS n_cases FROM service_cases GROUP BY type, status
