WITH typed AS (
    SELECT construction__c,
           read_time(changeover_date_asset_management__c) AS changeover_date_asset_management__c,
           -- Its name makes it a time and then a measure, which leaves seconds since 1970.
           epoch(read_time(installation_power_date__c)) AS installation_power_date__c
    FROM operational_controls
)
FROM typed
QUALIFY 1 = row_number() OVER (
    PARTITION BY construction__c
    ORDER BY changeover_date_asset_management__c NULLS LAST, installation_power_date__c NULLS LAST
)
