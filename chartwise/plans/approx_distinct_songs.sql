-- Distinct songs per country, chart and year (the exact count).
SELECT country_id, chart, CAST(year(chart_date) AS INTEGER) AS year,
       CAST(COUNT(DISTINCT song_id) AS DOUBLE) AS distinct_songs
FROM charts GROUP BY 1, 2, 3
