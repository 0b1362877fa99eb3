-- uses: newest_cases
SELECT id, change_id, assetid, parentid, status, ownerid, custo__c, closeddate, lastmodifieddate
FROM newest_cases
