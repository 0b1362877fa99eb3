SELECT id, distrito__c, place_name(distrito__c) AS district FROM accounts
