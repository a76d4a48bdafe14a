-- Per chart and year, distinct songs that reached No. 1.
SELECT chart, CAST(year(chart_date) AS INTEGER) AS year, COUNT(DISTINCT song_id) AS no1_songs
FROM charts WHERE chart_pos = 1 GROUP BY 1, 2
