-- DuckDB counts edits in bytes, so each other character is first replaced by a one-byte stand-in.
-- uses: district_lots
SELECT id, a.district, l.lote,
       (SELECT first(k.district ORDER BY levenshtein(k.district, a.one_byte_each), k.district)
        FROM district_lots k
        WHERE l.lote IS NULL AND levenshtein(k.district, a.one_byte_each) <= 2) AS suggestion
FROM (
    SELECT id, place_name(distrito__c) AS district,
           regexp_replace(district, '[^\x00-\x7f]', '?', 'g') AS one_byte_each
    FROM accounts
) a
LEFT JOIN district_lots l ON l.district = a.district
