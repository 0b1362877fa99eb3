-- uses: charging_posts
SELECT id AS eq_id, latitude, longitude FROM charging_posts
