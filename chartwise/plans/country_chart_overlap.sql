-- Per year and pair of known countries with top200 songs: shared songs and Jaccard index.
WITH s AS (
  SELECT DISTINCT year(c.chart_date) AS year, r.country, c.song_id
  FROM charts c JOIN regions r ON r.country_id = c.country_id
  WHERE c.chart = 'top200'
), n AS (
  SELECT year, country, COUNT(*) AS n FROM s GROUP BY 1, 2
), pairs AS (
  SELECT a.year, a.country AS country_a, b.country AS country_b, a.n AS na, b.n AS nb
  FROM n a JOIN n b ON a.year = b.year AND a.country < b.country
), shared AS (
  SELECT a.year, a.country AS country_a, b.country AS country_b, COUNT(*) AS shared
  FROM s a JOIN s b ON a.year = b.year AND a.song_id = b.song_id AND a.country < b.country
  GROUP BY 1, 2, 3
)
SELECT CAST(p.year AS INTEGER) AS year, p.country_a, p.country_b,
       COALESCE(x.shared, 0) AS shared,
       CAST(COALESCE(x.shared, 0) AS DOUBLE) / (p.na + p.nb - COALESCE(x.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN shared x
  ON x.year = p.year AND x.country_a = p.country_a AND x.country_b = p.country_b
