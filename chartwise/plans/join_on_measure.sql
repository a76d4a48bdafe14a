-- Groups (chart, title) whose No. 1 count equals some chart's maximum, under that chart.
WITH counts AS (
  SELECT chart, song, COUNT(*) AS n FROM charts WHERE chart_pos = 1 GROUP BY chart, song
), maxima AS (
  SELECT chart, MAX(n) AS best FROM counts GROUP BY chart
)
SELECT m.chart, c.song, CAST(c.n AS DOUBLE) / 69 AS mean_time_in_pos_1
FROM maxima m JOIN counts c ON c.n = m.best
ORDER BY m.chart DESC, mean_time_in_pos_1 DESC, c.song NULLS FIRST
