-- uses: sound_records
WITH latest AS (
    SELECT record ->> 'Id' AS id, record ->> 'ID_Mobi_E__c' AS station,
           record ->> 'Brand_and_Model_Name__c' AS model, record ->> 'Potencia_kW__c' AS kw,
           record ->> 'N_Plugs__c' AS n_plugs, record ->> 'Warranty_years__c' AS warranty
    FROM sound_records
    WHERE object_name = 'Equipment__c' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT id, id_mobi_e__c, brand_and_model_name__c, read_number(potencia_kw__c) AS potencia_kw__c,
       n_plugs__c, warranty_years__c
FROM equipment ANTI JOIN latest USING (id)
UNION ALL
SELECT id, station, model, read_number(kw), read_number(n_plugs), read_number(warranty)
FROM latest
