SELECT c.id, c.status, o.id AS order_id, o.status AS order_status
FROM service_cases c
LEFT JOIN service_cases o ON o.parentid = c.id AND o.type = 'PEDIDO_OPERACAO'
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.id ORDER BY read_time(o.createddate) DESC NULLS LAST, o.id
)
