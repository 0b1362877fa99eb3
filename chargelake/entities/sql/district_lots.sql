SELECT lote::BIGINT AS lote, unnest(string_split(names, '/')) AS district
FROM (VALUES
    (1, 'viana do castelo/braga'), (2, 'vila real/braganca/porto'), (3, 'aveiro/viseu/guarda'),
    (4, 'coimbra/castelo branco'), (5, 'leiria'), (6, 'santarem/portalegre/evora'),
    (7, 'lisboa'), (8, 'setubal'), (9, 'beja/faro'),
    (10, 'ilha da madeira/ilha de porto santo/ilha de santa maria/ilha de sao miguel'),
    (10, 'ilha terceira/ilha de sao jorge/ilha do pico/ilha do faial/ilha da graciosa'),
    (10, 'ilha das flores/ilha do corvo'),
    (101, 'a coruna/coruna/acoruna/lugo/coruna, a'), (102, 'ourense/pontevedra'),
    (103, 'asturias/cantabria'), (104, 'leon/palencia/burgos'),
    (105, 'vizcaya/guipuzcoa/alava/araba/araba alava/navarra/la rioja'),
    (105, 'gipuzkoa/bizkaia/rioja, la/pais basco'),
    (106, 'huesca/lleida'), (107, 'girona/barcelona/tarragona'),
    (108, 'zaragoza/albacete/soria/segovia'), (109, 'salamanca/avila/valladolid'),
    (110, 'madrid/guadalajara/cuenca/teruel'), (111, 'zamora/toledo/ciudad real'),
    (112, 'badajoz/caceres/cordoba/jaen/huelva'), (113, 'sevilla/granada/almeria'),
    (114, 'cadiz/malaga'), (115, 'castellon/castello/castello de la plana/valencia'),
    (116, 'alicante/murcia/alacant'), (117, 'santa cruz de tenerife/tenerife'),
    (118, 'palmas, las/las palmas/las palmas de gran canaria'), (119, 'illes balears/baleares')
) AS lots(lote, names)
