-- Names held by two or more artist ids.
SELECT artist, COUNT(DISTINCT artist_id) AS n_ids, list(DISTINCT artist_id ORDER BY artist_id) AS artist_ids
FROM artists WHERE artist IS NOT NULL
GROUP BY artist HAVING COUNT(DISTINCT artist_id) >= 2
