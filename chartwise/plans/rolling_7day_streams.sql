-- Per song, country and top200 day: streams and days with rows over that day and the six before.
WITH d AS (
  SELECT song_id, country_id, chart_date, SUM(num_streams) AS s
  FROM charts WHERE chart = 'top200' GROUP BY 1, 2, 3
)
SELECT a.song_id, a.country_id, a.chart_date,
       CAST(SUM(b.s) AS BIGINT) AS streams_7d, CAST(COUNT(*) AS INTEGER) AS days_7d
FROM d a JOIN d b
  ON b.song_id = a.song_id AND b.country_id = a.country_id
 AND b.chart_date BETWEEN a.chart_date - INTERVAL 6 DAY AND a.chart_date
GROUP BY 1, 2, 3
