-- uses: described_versions
SELECT id, symptom__c, sintoma FROM described_versions WHERE change_id IS NULL
