FROM service_cases ORDER BY id LIMIT 25
