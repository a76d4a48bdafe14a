-- Move labels of distinct rows against the position change since the calendar day before.
WITH d AS (SELECT DISTINCT * FROM charts),
prev AS (
  SELECT song_id, country_id, chart, chart_date + INTERVAL 1 DAY AS next_day, MIN(chart_pos) AS prev_pos
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT d.chart, d.move,
       CASE WHEN p.prev_pos IS NULL THEN 'ENTRY'
            WHEN d.chart_pos = p.prev_pos THEN 'SAME_POSITION'
            WHEN d.chart_pos < p.prev_pos THEN 'MOVE_UP'
            ELSE 'MOVE_DOWN' END AS expected,
       COUNT(*) AS n
FROM d LEFT JOIN prev p
  ON p.song_id = d.song_id AND p.country_id = d.country_id AND p.chart = d.chart
 AND CAST(p.next_day AS DATE) = d.chart_date
GROUP BY 1, 2, 3
