-- Per year, the 10 existing artists with the most top200 streams, ties by smaller id.
WITH t AS (
  SELECT year(c.chart_date) AS year, m.artist_id, SUM(c.num_streams) AS total
  FROM charts c JOIN chart_artist_mapping m ON m.song_id = c.song_id
  WHERE c.chart = 'top200' AND m.artist_id IN (SELECT artist_id FROM artists)
  GROUP BY 1, 2 HAVING SUM(c.num_streams) IS NOT NULL
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY total DESC, artist_id) AS rk FROM t
)
SELECT CAST(r.year AS INTEGER) AS year, CAST(r.rk AS INTEGER) AS rank, r.artist_id, a.artist,
       CAST(r.total AS BIGINT) AS total_streams
FROM r JOIN artists a ON a.artist_id = r.artist_id
WHERE r.rk <= 10
