SELECT id, origin, status FROM service_cases WHERE origin IN ('Telefone', 'Email')
