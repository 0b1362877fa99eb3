-- uses: station_posts
WITH measured AS (
    SELECT eq_id, asset_id,
           abs(latitude_y) <= 90 AND abs(longitude_y) <= 180
               AND (latitude_y <> 0 OR longitude_y <> 0) AS post_usable,
           abs(latitude_x) <= 90 AND abs(longitude_x) <= 180
               AND (latitude_x <> 0 OR longitude_x <> 0) AS control_usable,
           CASE WHEN post_usable AND control_usable THEN 2 * 6371000 * asin(least(1, sqrt(
               sin(radians(latitude_y - latitude_x) / 2) ^ 2
               + cos(radians(latitude_x)) * cos(radians(latitude_y))
                   * sin(radians(longitude_y - longitude_x) / 2) ^ 2
           ))) END AS distance_m
    FROM station_posts
)
SELECT eq_id, asset_id,
       CASE WHEN post_usable IS NOT TRUE THEN 'post_unusable'
            WHEN control_usable IS NOT TRUE THEN 'control_unusable'
            WHEN distance_m > 500 THEN 'far' END AS problem,
       distance_m
FROM measured
WHERE problem IS NOT NULL
