-- uses: station_posts
SELECT eq_id, asset_id, n_plugs__c AS n_declared, count(p.id) AS n_recorded
FROM station_posts LEFT JOIN plugs p ON p.equipment__c = eq_id
GROUP BY eq_id, asset_id, n_plugs__c
HAVING n_declared <> n_recorded
