-- Per known country and year, each linked artist's streams over the country's total.
WITH rows AS (
  SELECT country_id, year(chart_date) AS year, song_id, num_streams FROM charts
  WHERE chart = 'top200' AND num_streams IS NOT NULL
    AND country_id IN (SELECT country_id FROM regions)
), tot AS (
  SELECT country_id, year, SUM(num_streams) AS country_total FROM rows GROUP BY 1, 2
), art AS (
  SELECT r.country_id, r.year, l.artist_id, SUM(r.num_streams) AS artist_streams
  FROM rows r JOIN (SELECT DISTINCT song_id, artist_id FROM chart_artist_mapping) l ON l.song_id = r.song_id
  GROUP BY 1, 2, 3
)
SELECT g.country, CAST(a.year AS INTEGER) AS year, a.artist_id,
       CAST(a.artist_streams AS BIGINT) AS artist_streams, CAST(t.country_total AS BIGINT) AS country_total,
       CAST(a.artist_streams AS DOUBLE) / t.country_total AS share
FROM art a JOIN tot t ON t.country_id = a.country_id AND t.year = a.year
JOIN regions g ON g.country_id = a.country_id
