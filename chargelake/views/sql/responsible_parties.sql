-- uses: work_orders
SELECT case_id, status, po_owner, technical_contact_pse_name, pse_o_m FROM work_orders
