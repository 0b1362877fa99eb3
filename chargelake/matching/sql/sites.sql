-- uses: charging_posts
WITH RECURSIVE posts AS MATERIALIZED (
    SELECT id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM charging_posts
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), neighbours AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM posts a JOIN posts b ON b.lat BETWEEN a.lat - 0.00001 AND a.lat + 0.00001
    WHERE 30 >= 2 * 6371000 * asin(least(1, sqrt(
        sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
    )))
), reached(id, other) AS (
    SELECT id, id FROM posts
    UNION
    SELECT r.id, n.other FROM reached r JOIN neighbours n ON n.id = r.other
)
SELECT id AS eq_id, min(other) AS site_id, count(*) AS n_posts FROM reached GROUP BY id
