-- uses: described_versions
SELECT DISTINCT i.id AS case_id, o.id AS order_id, i.created_at AS incident_created,
       o.created_at AS order_created
FROM described_versions i JOIN described_versions o ON o.parentid = i.id
WHERE i.change_id IS NOT NULL AND i.tipo_solicitacao = 'Evento'
  AND o.change_id IS NOT NULL AND o.type = 'PEDIDO_OPERACAO'
  AND o.created_at BETWEEN i.created_at AND i.created_at + INTERVAL 48 HOURS
