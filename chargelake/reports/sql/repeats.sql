-- uses: incident_rows
SELECT case_id, asset_id, symptom__c, lag(id) OVER series AS previous_case_id,
       epoch(created_at - lag(created_at) OVER series) / 3600 AS gap_hours,
       coalesce(lag(closed_at) OVER series <= created_at, false) AS after_closing
FROM incident_rows
WHERE symptom__c IS NOT NULL AND created_at IS NOT NULL
WINDOW series AS (PARTITION BY asset_id, symptom__c ORDER BY created_at, id)
QUALIFY gap_hours <= 720
