-- uses: station_plugs, named_assets
SELECT (3 - grouping(country__c) - grouping(lote) - grouping(current_type__c))::INT AS detail,
       country__c, lote, current_type__c, count(DISTINCT asset_id) AS n_assets,
       count(DISTINCT eq_id) AS n_posts, count(*) AS n_plugs,
       coalesce(sum(power_kw__c), 0) AS power_kw
FROM station_plugs JOIN named_assets USING (asset_id)
GROUP BY ROLLUP (country__c, lote, current_type__c)
HAVING count(*) > 0
