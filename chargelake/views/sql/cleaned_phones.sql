SELECT id, phone, bare_phone(phone) AS cleaned_phone FROM accounts
