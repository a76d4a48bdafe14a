-- Rows, streams and distinct songs per (year, chart, country), (year, chart) and year.
SELECT 3 AS level, CAST(year(chart_date) AS INTEGER) AS year, chart, country_id,
       COUNT(*) AS n_rows, CAST(SUM(num_streams) AS BIGINT) AS streams, COUNT(DISTINCT song_id) AS songs
FROM charts GROUP BY 2, 3, 4
UNION ALL
SELECT 2, CAST(year(chart_date) AS INTEGER), chart, NULL,
       COUNT(*), CAST(SUM(num_streams) AS BIGINT), COUNT(DISTINCT song_id)
FROM charts GROUP BY 2, 3
UNION ALL
SELECT 1, CAST(year(chart_date) AS INTEGER), NULL, NULL,
       COUNT(*), CAST(SUM(num_streams) AS BIGINT), COUNT(DISTINCT song_id)
FROM charts GROUP BY 2
