-- uses: id_labels
SELECT id, name,
       CASE WHEN name ILIKE '%cabo preso%' THEN 'cabo preso'
            WHEN name ILIKE '%danificad%' THEN 'equipamento danificado'
            WHEN regexp_matches(lower(name), 'desligado|fora de serviço|out\D?of\D?order')
                THEN 'fora de serviço'
            WHEN regexp_matches(lower(name), 'não inicia|carregamento')
                THEN 'problema no carregamento'
            WHEN name ILIKE '%não rearma%' THEN 'disjuntor não rearma'
            WHEN regexp_matches(lower(name), 'offline|sem comunica') THEN 'offline'
            ELSE 'outro' END AS class
FROM id_labels
WHERE object_name = 'Symptom_Catalog__c'
