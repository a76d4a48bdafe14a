-- Per year and country, the 3 countries with the highest Jaccard index of top200 song sets.
WITH s AS (
  SELECT DISTINCT year(c.chart_date) AS year, r.country, c.song_id
  FROM charts c JOIN regions r ON r.country_id = c.country_id
  WHERE c.chart = 'top200'
), n AS (
  SELECT year, country, COUNT(*) AS n FROM s GROUP BY 1, 2
), shared AS (
  SELECT a.year, a.country AS ca, b.country AS cb, COUNT(*) AS shared
  FROM s a JOIN s b ON a.year = b.year AND a.song_id = b.song_id AND a.country <> b.country
  GROUP BY 1, 2, 3
), pairs AS (
  SELECT a.year, a.country, b.country AS other_country, COALESCE(x.shared, 0) AS shared,
         CAST(COALESCE(x.shared, 0) AS DOUBLE) / (a.n + b.n - COALESCE(x.shared, 0)) AS jaccard
  FROM n a JOIN n b ON a.year = b.year AND a.country <> b.country
  LEFT JOIN shared x ON x.year = a.year AND x.ca = a.country AND x.cb = b.country
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, country ORDER BY jaccard DESC, other_country) AS rk FROM pairs
)
SELECT CAST(year AS INTEGER) AS year, country, CAST(rk AS INTEGER) AS rank, other_country, jaccard, shared
FROM ranked WHERE rk <= 3
