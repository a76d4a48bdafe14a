WITH entry AS (
  SELECT c.song_id, r.country, min(c.chart_date) AS day
  FROM charts c JOIN regions r ON r.country_id = c.country_id
  WHERE c.chart = 'top200' AND r.country_id <> 0
  GROUP BY c.song_id, r.country
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS songs,
       count(*) FILTER (a.day < b.day) AS a_first,
       count(*) FILTER (a.day > b.day) AS b_first,
       count(*) FILTER (a.day = b.day) AS same_day,
       avg(b.day - a.day) AS mean_lag_days
FROM entry a JOIN entry b ON a.song_id = b.song_id AND a.country < b.country
GROUP BY a.country, b.country
