-- Per known country and year, the songs with the largest top200 stream sum.
WITH s AS (
  SELECT country_id, year(chart_date) AS year, song_id, SUM(num_streams) AS streams
  FROM charts WHERE chart = 'top200' AND country_id IN (SELECT country_id FROM regions)
  GROUP BY 1, 2, 3 HAVING SUM(num_streams) IS NOT NULL
)
SELECT r.country, CAST(s.year AS INTEGER) AS year, s.song_id, CAST(s.streams AS BIGINT) AS streams
FROM s JOIN regions r ON r.country_id = s.country_id
WHERE s.streams = (SELECT MAX(streams) FROM s x WHERE x.country_id = s.country_id AND x.year = s.year)
