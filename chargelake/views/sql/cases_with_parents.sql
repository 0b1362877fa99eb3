SELECT c.id, c.parentid, c.assetid, c.status, p.assetid AS assetid_parent, p.status AS status_parent
FROM service_cases c LEFT JOIN service_cases p ON p.id = c.parentid
