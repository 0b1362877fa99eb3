SELECT object_name, id, min(name) AS name
FROM crm_labels
WHERE name IS NOT NULL
GROUP BY object_name, id
