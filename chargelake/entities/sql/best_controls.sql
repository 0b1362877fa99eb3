FROM technical_controls
WHERE asset__c IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY asset__c
    ORDER BY source__c IS DISTINCT FROM 'GA',
             2 * (source__c IS NULL)::INT + 2 * (number_of_charging_stations__c IS NULL)::INT
                 + (construction__c IS NULL)::INT + (localizacao__c IS NULL)::INT
                 + (installation_type__c IS NULL)::INT + (nivel_tensao__c IS NULL)::INT
                 + (technical_observations__c IS NULL)::INT,
             number_of_charging_stations__c DESC NULLS LAST,
             id
)
