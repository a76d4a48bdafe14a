-- Per chart, the largest No. 1 row count of any title.
SELECT chart, MAX(n) AS best FROM (
  SELECT chart, song, COUNT(*) AS n FROM charts WHERE chart_pos = 1 AND song IS NOT NULL GROUP BY 1, 2
) GROUP BY chart
