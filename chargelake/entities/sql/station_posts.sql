-- uses: candidate_posts
SELECT * EXCLUDE (name_station_id, kept) FROM candidate_posts WHERE kept
