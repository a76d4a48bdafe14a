-- The first 30 rows of most_charted_songs in its order.
WITH counts AS (
  SELECT country_id, song_id, COUNT(*) AS n, MIN(song) AS song
  FROM charts WHERE chart = 'viral50'
  GROUP BY country_id, song_id
)
SELECT r.country, c.song_id, c.song, c.n AS times_in_viral50
FROM counts c JOIN regions r ON r.country_id = c.country_id
WHERE c.n = (SELECT MAX(n) FROM counts m WHERE m.country_id = c.country_id)
ORDER BY r.country, c.song NULLS FIRST, c.song_id
LIMIT 30
