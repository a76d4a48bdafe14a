WITH no1 AS (
  SELECT DISTINCT a.artist_id, a.artist, c.chart, r.country, c.chart_date
  FROM charts c
  JOIN regions r ON r.country_id = c.country_id AND r.country_id <> 0
  JOIN chart_artist_mapping m ON m.song_id = c.song_id
  JOIN artists a ON a.artist_id = m.artist_id
  WHERE c.chart_pos = 1
)
SELECT artist_id, artist, chart, country, min(chart_date) AS first_day,
       CAST(min(chart_date) - (SELECT min(o.chart_date) FROM no1 o WHERE o.artist_id = no1.artist_id AND o.chart = no1.chart) AS INT) AS days_after_first
FROM no1
GROUP BY artist_id, artist, chart, country
