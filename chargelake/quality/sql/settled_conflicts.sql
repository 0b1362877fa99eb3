-- uses: candidate_posts
SELECT asset_id, count(DISTINCT eq_id) AS n_posts, count(DISTINCT id_mobi_e__c) AS n_station_ids,
       name_station_id, count(DISTINCT eq_id) FILTER (kept) AS n_kept,
       count(p.id) FILTER (NOT kept) AS n_plugs_lost,
       CASE WHEN n_station_ids = 1 THEN 'same_id' WHEN n_kept > 0 THEN 'matched_name'
            ELSE 'all_dropped' END AS outcome
FROM candidate_posts LEFT JOIN plugs p ON p.equipment__c = eq_id
GROUP BY asset_id, name_station_id
HAVING n_posts > 1
