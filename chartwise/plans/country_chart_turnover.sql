-- Per country, chart and Monday-start week: distinct songs, songs not listed the week before, their share.
WITH w AS (
  SELECT DISTINCT country_id, chart, CAST(date_trunc('week', chart_date) AS DATE) AS week_start, song_id FROM charts
)
SELECT a.country_id, a.chart, a.week_start, COUNT(*) AS songs,
       COUNT(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM w b WHERE b.country_id = a.country_id AND b.chart = a.chart
           AND b.song_id = a.song_id AND b.week_start = a.week_start - INTERVAL 7 DAY)) AS new_songs,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM w b WHERE b.country_id = a.country_id AND b.chart = a.chart
           AND b.song_id = a.song_id AND b.week_start = a.week_start - INTERVAL 7 DAY)) AS DOUBLE) / COUNT(*) AS turnover
FROM w a GROUP BY 1, 2, 3
