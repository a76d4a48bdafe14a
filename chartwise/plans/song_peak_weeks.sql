-- Per song, country and chart: best position, distinct Monday-start weeks with a row at it, first such week.
WITH best AS (
  SELECT song_id, country_id, chart, MIN(chart_pos) AS peak_pos FROM charts GROUP BY 1, 2, 3
)
SELECT b.song_id, b.country_id, b.chart, b.peak_pos,
       COUNT(DISTINCT date_trunc('week', c.chart_date)) AS weeks_at_peak,
       CAST(MIN(date_trunc('week', c.chart_date)) AS DATE) AS first_peak_week
FROM best b JOIN charts c
  ON c.song_id = b.song_id AND c.country_id = b.country_id AND c.chart = b.chart AND c.chart_pos = b.peak_pos
GROUP BY 1, 2, 3, 4
