-- Per country, the song ids whose viral50 row count is the country's largest.
WITH c AS (
  SELECT country_id, song_id, COUNT(*) AS n FROM charts WHERE chart = 'viral50' GROUP BY 1, 2
)
SELECT country_id, song_id, n FROM c
WHERE n = (SELECT MAX(n) FROM c x WHERE x.country_id = c.country_id)
