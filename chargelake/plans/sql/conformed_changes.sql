SELECT * REPLACE (
    as_utc(extracted_at) AS extracted_at,
    read_number(intervention_duration__c) AS intervention_duration__c,
    read_time(createddate) AS createddate, read_time(create_date__c) AS create_date__c,
    read_time(closeddate) AS closeddate, read_time(closed_date__c) AS closed_date__c,
    read_time(data_de_agendamento__c) AS data_de_agendamento__c,
    read_time(data_de_intervencao__c) AS data_de_intervencao__c,
    read_time(lastmodifieddate) AS lastmodifieddate
)
FROM case_changes c
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY read_time(c.lastmodifieddate) DESC NULLS LAST, change_id DESC
)
