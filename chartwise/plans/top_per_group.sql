-- Per chart and year, the song ids with the most No. 1 rows.
WITH c AS (
  SELECT chart, year(chart_date) AS year, song_id, COUNT(*) AS n FROM charts WHERE chart_pos = 1 GROUP BY 1, 2, 3
)
SELECT chart, CAST(year AS INTEGER) AS year, song_id, n FROM c
WHERE n = (SELECT MAX(n) FROM c x WHERE x.chart = c.chart AND x.year = c.year)
