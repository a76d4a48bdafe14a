-- Per known country, chart and year, the songs with the longest run of
-- consecutive No. 1 days (a run counts in the year it starts).
WITH days AS (
  SELECT DISTINCT country_id, chart, song_id, chart_date FROM charts
  WHERE chart_pos = 1 AND country_id IN (SELECT country_id FROM regions)
), starts AS (
  SELECT d.* FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM days p WHERE p.country_id = d.country_id AND p.chart = d.chart
      AND p.song_id = d.song_id AND p.chart_date = d.chart_date - INTERVAL 1 DAY)
), runs AS (
  SELECT s.country_id, s.chart, s.song_id, s.chart_date AS run_start,
         (SELECT COUNT(*) FROM days x WHERE x.country_id = s.country_id AND x.chart = s.chart
            AND x.song_id = s.song_id AND x.chart_date >= s.chart_date
            AND x.chart_date < COALESCE((SELECT MIN(n.chart_date) FROM starts n
                  WHERE n.country_id = s.country_id AND n.chart = s.chart AND n.song_id = s.song_id
                    AND n.chart_date > s.chart_date), DATE '9999-12-31')) AS run_days
  FROM starts s
), best AS (
  SELECT country_id, chart, year(run_start) AS year, song_id,
         MAX(run_days) AS streak_days, arg_min(run_start, (-run_days, run_start)) AS first_day
  FROM runs GROUP BY 1, 2, 3, 4
)
SELECT r.country, b.chart, CAST(b.year AS INTEGER) AS year, b.song_id, b.streak_days, b.first_day
FROM best b JOIN regions r ON r.country_id = b.country_id
WHERE b.streak_days = (SELECT MAX(streak_days) FROM best x
                       WHERE x.country_id = b.country_id AND x.chart = b.chart AND x.year = b.year)
