"""Record linkage for relationships that are missing or incorrect in the CRM."""
