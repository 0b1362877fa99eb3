-- uses: charging_posts
SELECT id AS eq_id, latitude, longitude
FROM charging_posts
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
