SELECT type, priority, list(hours ORDER BY hours) AS all_hours
FROM (SELECT *, epoch(read_time(closeddate) - read_time(createddate)) / 3600 AS hours
      FROM service_cases)
WHERE hours >= 0
GROUP BY type, priority
