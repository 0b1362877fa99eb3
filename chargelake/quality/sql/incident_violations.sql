-- uses: task_owners
SELECT case_id, rule_name, asset_id, status, task_owner, days_task_owner
FROM (
    SELECT 'negative_days' AS rule_name, * FROM task_owners WHERE days_task_owner < 0
    UNION ALL SELECT 'no_task_owner', * FROM task_owners WHERE task_owner IS NULL
    UNION ALL SELECT 'closed_before_created', * FROM task_owners
    WHERE case_id IN (SELECT id FROM incident_rows WHERE closed_at < created_at)
)
