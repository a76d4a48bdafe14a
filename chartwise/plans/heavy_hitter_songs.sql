-- Per year, songs with at least 1% of all top200 streams (exact sums).
WITH s AS (
  SELECT year(chart_date) AS year, song_id, SUM(num_streams) AS streams
  FROM charts WHERE chart = 'top200' AND num_streams IS NOT NULL GROUP BY 1, 2
), t AS (SELECT year, SUM(streams) AS year_total FROM s GROUP BY 1)
SELECT CAST(s.year AS INTEGER) AS year, s.song_id, CAST(s.streams AS BIGINT) AS streams,
       CAST(t.year_total AS BIGINT) AS year_total
FROM s JOIN t ON t.year = s.year
WHERE s.streams * 100 >= t.year_total
