WITH days AS (
  SELECT DISTINCT song_id, country_id, chart, chart_date FROM charts
), marked AS (
  SELECT *, CASE WHEN chart_date - LAG(chart_date) OVER w <= 7 THEN 0 ELSE 1 END AS starts
  FROM days WINDOW w AS (PARTITION BY song_id, country_id, chart ORDER BY chart_date)
), numbered AS (
  SELECT *, SUM(starts) OVER (PARTITION BY song_id, country_id, chart ORDER BY chart_date) AS run FROM marked
), runs AS (
  SELECT song_id, country_id, chart, MIN(chart_date) AS a, MAX(chart_date) AS z FROM numbered GROUP BY song_id, country_id, chart, run
), links AS (
  SELECT DISTINCT song_id, artist_id FROM chart_artist_mapping
), credited AS (
  SELECT l.artist_id, r.* FROM runs r JOIN links l ON l.song_id = r.song_id
)
SELECT p.artist_id, p.country_id, p.chart, p.song_id AS song_a, q.song_id AS song_b,
       GREATEST(p.a, q.a) AS first_day, LEAST(p.z, q.z) AS last_day,
       CAST(LEAST(p.z, q.z) - GREATEST(p.a, q.a) + 1 AS INTEGER) AS days
FROM credited p JOIN credited q
  ON q.artist_id = p.artist_id AND q.country_id = p.country_id AND q.chart = p.chart
 AND p.song_id < q.song_id AND p.a <= q.z AND q.a <= p.z
