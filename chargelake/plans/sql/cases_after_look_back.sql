-- uses: reread_cases as kept_cases, held_cases
SELECT table_name, case_id, h.asset_id, h.status, h.modified_at AS lastmodifieddate, holder,
       coalesce(h.modified_at < h.second_mark
                AND (e.modified_at IS NULL OR e.modified_at < h.modified_at), false) AS recovered
FROM held_cases h LEFT JOIN early_cases e USING (table_name, case_id)
