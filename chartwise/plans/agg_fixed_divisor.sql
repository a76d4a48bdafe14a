-- Per chart and title, No. 1 rows divided by 69.
SELECT chart, song, CAST(COUNT(*) AS DOUBLE) / 69 AS per_country
FROM charts WHERE chart_pos = 1 AND song IS NOT NULL GROUP BY 1, 2
