-- uses: companies
SELECT translate(phone, '012345678', '999999999') AS shape, count(*) AS n_rows,
       count(DISTINCT empresa_id) AS n_companies, min(phone) AS example_phone
FROM companies
GROUP BY shape
