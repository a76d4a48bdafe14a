-- Per song and chart: first and last day, distinct days and countries, best
-- position, distinct days with a row at the best position, total streams.
WITH b AS (
  SELECT song_id, chart, MIN(chart_date) AS first_day, MAX(chart_date) AS last_day,
         COUNT(DISTINCT chart_date) AS days, COUNT(DISTINCT country_id) AS countries,
         MIN(chart_pos) AS best_pos, CAST(SUM(num_streams) AS BIGINT) AS total_streams
  FROM charts GROUP BY song_id, chart
)
SELECT b.song_id, b.chart, b.first_day, b.last_day, b.days, b.countries, b.best_pos,
       (SELECT COUNT(DISTINCT c.chart_date) FROM charts c
        WHERE c.song_id = b.song_id AND c.chart = b.chart AND c.chart_pos = b.best_pos) AS days_at_best,
       b.total_streams
FROM b
