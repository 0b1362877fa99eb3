SELECT id,
       CASE WHEN plug_id__c IN (point_id__c, name) THEN plug_id__c
            WHEN point_id__c = name THEN name
            ELSE coalesce(point_id__c, plug_id__c, name) END AS tomada
FROM plugs
