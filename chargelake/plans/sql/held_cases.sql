-- uses: kept_incidents as incident_rows, kept_orders as order_rows, task_owners
SELECT k.*, if(table_name = 'eventos', t.task_owner, k.party) AS holder,
       t.task_owner_attribution_date, t.days_task_owner::DOUBLE AS days_task_owner
FROM kept_cases k LEFT JOIN task_owners t ON t.case_id = k.case_id AND table_name = 'eventos'
