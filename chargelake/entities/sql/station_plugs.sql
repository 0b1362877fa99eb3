-- uses: station_posts, public_plug_ids
SELECT p.id AS componente_eq_id, e.asset_id, e.ct_id, e.eq_id, t.tomada, p.*
FROM plugs p
JOIN station_posts e ON e.eq_id = p.equipment__c
JOIN public_plug_ids t ON t.id = p.id
