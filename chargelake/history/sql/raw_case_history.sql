-- uses: case_versions
SELECT id, assetid, status, ownerid, custo__c, lastmodifieddate, change_id, batch_no,
       as_utc(extracted_at) AS extracted_at
FROM case_versions
