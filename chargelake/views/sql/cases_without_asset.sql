SELECT c.id, c.assetid
FROM service_cases c LEFT JOIN assets a ON a.id = c.assetid
WHERE a.id IS NULL
