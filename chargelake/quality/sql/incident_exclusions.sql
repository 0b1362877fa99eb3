-- uses: described_versions
SELECT id, assetid, create_date__c,
       CASE WHEN assetid IS NULL THEN 'no_asset'
            WHEN assetid NOT IN (SELECT id FROM assets) THEN 'unknown_asset'
            WHEN assetid NOT IN (SELECT id FROM stations) THEN 'asset_out_of_scope'
            WHEN created_on IS NULL THEN 'unreadable_date'
            WHEN created_on < '2018-04-14' THEN 'too_old'
            ELSE 'in_the_future' END AS reason
FROM described_versions
WHERE change_id IS NULL AND tipo_solicitacao = 'Evento' AND NOT is_incident
