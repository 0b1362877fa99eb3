SELECT key_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'case_changes.id' AS key_name, id AS key_value FROM case_changes
    UNION ALL SELECT 'equipment.serial_number__c', serial_number__c FROM equipment
    UNION ALL SELECT 'equipment.id_mobi_e__c', id_mobi_e__c FROM equipment
    UNION ALL SELECT 'plugs.plug_id__c', plug_id__c FROM plugs
    UNION ALL SELECT 'accounts.nipc__c', nipc__c FROM accounts
)
GROUP BY key_name, key_value
HAVING count(*) > 1
