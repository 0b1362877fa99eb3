-- uses: case_versions
SELECT id, assetid, parentid, status, ownerid, custo__c, closeddate, lastmodifieddate,
       coalesce(batch_no, 0) AS loaded_batch, 'CRM' AS _source_system
FROM case_versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY batch_no DESC NULLS LAST, modified_at DESC NULLS LAST, change_id DESC
)
