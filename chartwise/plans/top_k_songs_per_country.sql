-- Per known country and chart, the 10 songs with the most rows, ties by smaller id.
WITH c AS (
  SELECT country_id, chart, song_id, COUNT(*) AS n FROM charts
  WHERE country_id IN (SELECT country_id FROM regions)
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country_id, chart ORDER BY n DESC, song_id) AS rk FROM c
)
SELECT g.country, r.chart, CAST(r.rk AS INTEGER) AS rank, r.song_id, r.n AS appearances
FROM r JOIN regions g ON g.country_id = r.country_id
WHERE r.rk <= 10
