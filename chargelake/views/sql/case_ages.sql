-- uses: case_times
SELECT id, coalesce(coalesce(closed_at::DATE, DATE '2026-07-01') - created_at::DATE, 0) AS age_days
FROM case_times
