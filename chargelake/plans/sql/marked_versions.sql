-- uses: case_versions
WITH marks AS (
    SELECT batch_no, max(max(modified_at)) OVER (
        ORDER BY batch_no NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM case_versions
    GROUP BY batch_no
)
SELECT v.id, v.batch_no, v.modified_at, m.mark,
       m.mark IS NULL OR coalesce(v.modified_at >= m.mark, false) AS taken
FROM case_versions v JOIN marks m ON m.batch_no IS NOT DISTINCT FROM v.batch_no
