-- uses: stored_orders as order_rows, work_orders
WITH due AS (
    SELECT *, createddate AS wo_createddate, owner_name AS po_owner,
           contact_name AS technical_contact_pse_name, party AS pse_o_m
    FROM newest_cases
    WHERE is_order
), cells AS (
    SELECT case_id, field, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM work_orders)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (case_id))))
    EXCEPT
    SELECT case_id, field, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM due)
    UNPIVOT INCLUDE NULLS (cell FOR field IN (COLUMNS(* EXCLUDE (case_id))))
)
SELECT case_id, 'missing' AS problem FROM due ANTI JOIN work_orders USING (case_id)
UNION
SELECT case_id, if(case_id IN (SELECT case_id FROM due), 'outdated', 'obsolete') FROM cells
