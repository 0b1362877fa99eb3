-- uses: marked_versions
WITH arrivals AS (
    SELECT id, min(coalesce(batch_no, 0)) AS first_batch
    FROM marked_versions
    WHERE taken
    GROUP BY id
)
SELECT batch_no, mark AS mark_before, greatest(mark, max(modified_at)) AS mark_after,
       count(*) AS n_rows, count(*) FILTER (NOT taken) AS n_skipped,
       count(DISTINCT id) FILTER (taken AND first_batch = batch_no) AS n_inserted,
       count(DISTINCT id) FILTER (taken AND first_batch < batch_no) AS n_updated,
       (SELECT count(*) FROM arrivals a WHERE a.first_batch <= batch_no) AS n_stored
FROM marked_versions LEFT JOIN arrivals USING (id)
WHERE batch_no IS NOT NULL
GROUP BY batch_no, mark
