-- uses: newest_cases
FROM newest_cases WHERE is_order
