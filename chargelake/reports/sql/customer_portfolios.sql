-- uses: companies, incident_rows
WITH symptoms AS (
    SELECT empresa_id, sintoma, count(*) AS n
    FROM incident_rows JOIN companies USING (asset_id)
    GROUP BY ALL
), complaints AS (
    SELECT empresa_id, sum(n)::BIGINT AS n,
           first(sintoma ORDER BY n DESC, sintoma) FILTER (sintoma <> '') AS top_symptom
    FROM symptoms
    GROUP BY empresa_id
)
SELECT empresa_id, nome_empresa, cae, count(*) AS n_assets,
       coalesce(sum(contract_serv_value__c), 0) AS contract_value, coalesce(n, 0) AS n_incidents,
       n_incidents / n_assets AS incidents_per_asset, top_symptom
FROM companies JOIN stations USING (asset_id) LEFT JOIN complaints USING (empresa_id)
WHERE empresa_id IS NOT NULL
GROUP BY empresa_id, nome_empresa, cae, n, top_symptom
