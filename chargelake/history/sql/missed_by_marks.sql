-- uses: marked_versions
SELECT id, if(stored_modified IS NULL, 'absent', 'stale') AS problem, stored_modified,
       max(modified_at) AS source_modified, count(DISTINCT modified_at) AS n_missed
FROM (
    SELECT *, max(modified_at) FILTER (taken) OVER (PARTITION BY id) AS stored_modified
    FROM marked_versions
    WHERE modified_at IS NOT NULL
)
WHERE stored_modified IS NULL OR modified_at > stored_modified
GROUP BY id, stored_modified
