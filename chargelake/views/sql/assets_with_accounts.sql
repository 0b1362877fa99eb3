SELECT a.id, a.accountid, a.name, a.address__c, c.name AS name_account,
       c.address__c AS address__c_account, c.nipc__c
FROM assets a LEFT JOIN accounts c ON c.id = a.accountid
