-- uses: sound_records
SELECT response_id, record_no,
       nullif(nullif(record ->> 'Potencia_kW__c', 'None'), 'nan') AS potencia_kw__c,
       nullif(nullif(record ->> 'Exist_Serial_Number__c', 'None'), 'nan') AS exist_serial_number__c
FROM sound_records
WHERE object_name = 'Equipment__c'
