-- uses: candidate_posts
SELECT eq_id, asset_id, id_mobi_e__c, name_station_id, kept FROM candidate_posts
