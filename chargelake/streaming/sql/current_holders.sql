-- uses: current_incidents as incident_rows, current_orders as order_rows, task_owners
SELECT case_id, asset_id, status, task_owner, task_owner_attribution_date, days_task_owner
FROM task_owners
