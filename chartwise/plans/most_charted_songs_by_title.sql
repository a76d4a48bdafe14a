-- Per country, the (song id, exact title) pairs with the most viral50 rows.
WITH counts AS (
  SELECT country_id, song_id, song, COUNT(*) AS n
  FROM charts WHERE chart = 'viral50'
  GROUP BY country_id, song_id, song
)
SELECT r.country, c.song_id, c.song, c.n AS times_in_viral50
FROM counts c JOIN regions r ON r.country_id = c.country_id
WHERE c.n = (SELECT MAX(n) FROM counts m WHERE m.country_id = c.country_id)
ORDER BY r.country, c.song NULLS FIRST, c.song_id
