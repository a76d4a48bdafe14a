-- Weekly (Monday start) counts of distinct NEW_ENTRY / RE_ENTRY rows per country and chart.
WITH d AS (
  SELECT DISTINCT * FROM charts WHERE move IN ('NEW_ENTRY', 'RE_ENTRY')
)
SELECT country_id, chart, CAST(date_trunc('week', chart_date) AS DATE) AS week_start,
       COUNT(*) FILTER (WHERE move = 'NEW_ENTRY') AS new_entries,
       COUNT(*) FILTER (WHERE move = 'RE_ENTRY') AS re_entries,
       COUNT(DISTINCT song_id) AS songs
FROM d GROUP BY 1, 2, 3
