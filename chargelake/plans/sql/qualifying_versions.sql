-- Each version once per table whose filters it passes, on a station in scope at either time.
-- uses: described_versions, scope_changes
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY modified_at DESC, change_id DESC) = 1
               AS is_newest,
           coalesce(batch_no, 0) <= 3 AND 1 = row_number() OVER (
               PARTITION BY id, coalesce(batch_no, 0) <= 3 ORDER BY modified_at DESC, change_id DESC
           ) AS was_newest,
           max(modified_at) FILTER (change_id IS NULL) OVER () AS first_mark,
           max(modified_at) FILTER (coalesce(batch_no, 0) <= 3) OVER () AS second_mark
    FROM described_versions
)
SELECT 'eventos' AS table_name, * FROM ranked JOIN scope_changes USING (asset_id)
WHERE tipo_solicitacao = 'Evento' AND created_on BETWEEN '2018-04-14' AND '2026-07-01'
UNION ALL
SELECT 'pedidos_operacao', * FROM ranked JOIN scope_changes USING (asset_id)
WHERE type = 'PEDIDO_OPERACAO'
