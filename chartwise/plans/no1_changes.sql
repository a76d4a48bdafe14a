-- Listed days whose No. 1 (smallest id at position 1) differs from the previous listed day's.
WITH d AS (
  SELECT country_id, chart, chart_date, MIN(song_id) AS song_id
  FROM charts WHERE chart_pos = 1 GROUP BY 1, 2, 3
), p AS (
  SELECT d.*,
    (SELECT MAX(x.chart_date) FROM d x WHERE x.country_id = d.country_id AND x.chart = d.chart
       AND x.chart_date < d.chart_date) AS previous_day
  FROM d
)
SELECT p.country_id, p.chart, p.chart_date, p.song_id, p.previous_day, q.song_id AS previous_song_id
FROM p JOIN d q ON q.country_id = p.country_id AND q.chart = p.chart AND q.chart_date = p.previous_day
WHERE q.song_id <> p.song_id
