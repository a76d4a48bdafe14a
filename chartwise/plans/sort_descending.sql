-- No. 1 rows per chart and title, by chart and count descending, then title.
SELECT chart, song, COUNT(*) AS n FROM charts WHERE chart_pos = 1
GROUP BY 1, 2 ORDER BY chart DESC, n DESC, song NULLS FIRST
