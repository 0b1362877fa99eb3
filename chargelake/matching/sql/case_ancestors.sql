WITH RECURSIVE climbed(id, ancestor) AS (
    SELECT id, id FROM service_cases
    UNION
    SELECT climbed.id, parent.id
    FROM climbed
    JOIN service_cases child ON child.id = climbed.ancestor
    JOIN service_cases parent ON parent.id = child.parentid
)
FROM climbed
