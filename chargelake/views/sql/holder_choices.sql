-- uses: task_owners
SELECT case_id, status, case_owner, pse_o_m, task_owner, task_owner_attribution_date
FROM task_owners
