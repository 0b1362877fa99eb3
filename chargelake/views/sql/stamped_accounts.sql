SELECT *, TIMESTAMP '2026-07-01' AS _ingestion_timestamp, 'CRM' AS _source_system FROM accounts
