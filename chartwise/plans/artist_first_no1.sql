-- Per existing artist, country and chart: first day a song of the artist was at position 1, and the smallest such song id that day.
WITH firsts AS (
  SELECT c.song_id, c.country_id, c.chart, MIN(c.chart_date) AS first_day
  FROM charts c WHERE c.chart_pos = 1 GROUP BY 1, 2, 3
), credited AS (
  SELECT DISTINCT l.artist_id, a.artist, f.country_id, f.chart, f.first_day, f.song_id
  FROM firsts f
  JOIN chart_artist_mapping l ON l.song_id = f.song_id
  JOIN artists a ON a.artist_id = l.artist_id
)
SELECT artist_id, artist, country_id, chart, MIN(first_day) AS first_day,
       arg_min(song_id, (first_day, song_id)) AS song_id
FROM credited GROUP BY artist_id, artist, country_id, chart
