SELECT column_name, by_hand::DATE - by_system::DATE AS days_after, count(*) AS n_cases
FROM (
    SELECT 'create_date__c' AS column_name, read_time(create_date__c) AS by_hand,
           read_time(createddate) AS by_system
    FROM service_cases
    UNION ALL
    SELECT 'closed_date__c', read_time(closed_date__c), read_time(closeddate) FROM service_cases
)
WHERE coalesce(by_hand, by_system) IS NOT NULL
GROUP BY column_name, days_after
