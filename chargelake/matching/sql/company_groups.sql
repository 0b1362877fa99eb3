WITH RECURSIVE details AS (
    SELECT id, unnest([1, 2, 3]) AS kind,
           unnest([trim(nipc__c, ' '), lower(trim(email__c, ' ')), bare_phone(phone)]) AS detail
    FROM accounts
), links AS MATERIALIZED (
    SELECT DISTINCT a.id, b.id AS other
    FROM details a JOIN details b USING (kind, detail)
    WHERE detail <> ''
), reached(id, other) AS (
    SELECT id, id FROM accounts
    UNION
    SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
)
SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
