-- uses: task_owners
SELECT task_owner, count(*) AS n_open, count(*) FILTER (days_task_owner < 8) AS n_to_7,
       count(*) FILTER (days_task_owner BETWEEN 8 AND 30) AS n_to_30,
       count(*) FILTER (days_task_owner BETWEEN 31 AND 90) AS n_to_90,
       count(*) FILTER (days_task_owner > 90) AS n_over_90, max(days_task_owner) AS max_days,
       first(case_id ORDER BY days_task_owner DESC, case_id) AS oldest_case_id
FROM task_owners
WHERE NOT is_finished(status)
GROUP BY task_owner
