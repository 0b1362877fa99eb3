-- uses: incident_rows, order_rows
WITH newest AS (
    FROM order_rows
    QUALIFY row_number() OVER (PARTITION BY parentid ORDER BY created_at DESC NULLS LAST, id) = 1
), held AS (
    SELECT i.*, o.party AS pse_o_m, o.created_at AS wo_createddate,
           i.status IN ('POR_INICIAR', 'EM_ANALISE', 'AGUARDA_FEEDBACK', 'FECHADO', 'CANCELADO')
               AS by_itself
    FROM incident_rows i LEFT JOIN newest o ON o.parentid = i.id
)
SELECT case_id, asset_id, status, pse, sintoma, owner_name AS case_owner, pse_o_m, wo_createddate,
       if(by_itself, owner_name, pse_o_m) AS task_owner,
       if(by_itself, created_at, wo_createddate) AS task_owner_attribution_date,
       coalesce(coalesce(closed_at::DATE, DATE '2026-07-01') - task_owner_attribution_date::DATE, 0)
           AS days_task_owner
FROM held
