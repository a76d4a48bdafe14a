-- Per chart, the one title with the most No. 1 rows; ties go to the smallest title.
WITH counts AS (
  SELECT chart, song, COUNT(*) AS n
  FROM charts WHERE chart_pos = 1 AND song IS NOT NULL
  GROUP BY chart, song
), best AS (
  SELECT chart, MAX(n) AS n FROM counts GROUP BY chart
)
SELECT b.chart, MIN(c.song) AS song, CAST(b.n AS DOUBLE) / 69 AS mean_time_in_pos_1
FROM best b JOIN counts c ON c.chart = b.chart AND c.n = b.n
GROUP BY b.chart, b.n
ORDER BY b.chart DESC
