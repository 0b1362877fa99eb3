SELECT id AS asset_id, *
FROM assets
WHERE tipo__c = 'Posto de carregamento'
  AND productfamily = 'Mobilidade Inteligente'
  AND country__c IN ('pt_PT', 'es_ES')
