-- uses: stored_incidents as incident_rows, stored_orders as order_rows, task_owners
SELECT t.case_id, t.asset_id, t.status, t.case_owner, i.modified_at AS lastmodifieddate,
       t.task_owner, t.task_owner_attribution_date, t.days_task_owner::DOUBLE AS days_task_owner
FROM task_owners t JOIN incident_rows i USING (case_id)
