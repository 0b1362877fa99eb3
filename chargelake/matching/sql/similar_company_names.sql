-- DuckDB counts edits in bytes, so each pair's characters are first numbered into single bytes.
WITH named AS (
    SELECT id, postal_code__c, regexp_extract_all(lower(trim(name, ' ')), '(?s).') AS letters
    FROM accounts
    WHERE postal_code__c <> ''
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, a.postal_code__c, a.letters AS mine, b.letters AS theirs,
           list_sort(list_distinct(mine || theirs)) AS alphabet
    FROM named a JOIN named b ON a.postal_code__c = b.postal_code__c AND a.id < b.id
)
SELECT id_a, id_b, postal_code__c, levenshtein(
    concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN mine], '')),
    concat(array_to_string([chr(list_position(alphabet, c)) FOR c IN theirs], ''))
)::INT AS n_edits
FROM pairs
WHERE n_edits <= 2
