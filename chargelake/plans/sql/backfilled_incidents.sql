-- uses: backfilled_cases as kept_cases, held_cases
SELECT case_id, h.asset_id, h.status, h.modified_at AS lastmodifieddate, holder AS task_owner,
       task_owner_attribution_date, days_task_owner, r.id IS NULL AS backfilled
FROM held_cases h LEFT JOIN rescoped_cases r USING (table_name, case_id)
WHERE table_name = 'eventos'
