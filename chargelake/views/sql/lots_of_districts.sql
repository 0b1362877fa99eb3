-- uses: company_districts, district_lots
SELECT district, lote, count(*) AS n_accounts
FROM company_districts LEFT JOIN district_lots USING (district)
GROUP BY district, lote
