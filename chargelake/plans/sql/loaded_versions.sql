-- The full extract, and the changes that one incremental run takes in after it.
-- uses: newest_cases
FROM described_versions WHERE change_id IS NULL
UNION ALL
FROM newest_cases
WHERE change_id IS NOT NULL
  AND modified_at >= (SELECT max(modified_at) FROM case_versions WHERE change_id IS NULL)
