-- no1_holders of every region as comma-joined text, a NULL artist as ''.
WITH counts AS (
  SELECT c.country_id, c.chart, year(c.chart_date) AS year, c.song_id, COUNT(*) AS max_days
  FROM charts c
  WHERE c.chart_pos = 1 AND c.move = 'SAME_POSITION'
    AND c.country_id IN (SELECT country_id FROM regions)
  GROUP BY 1, 2, 3, 4
), winners AS (
  SELECT * FROM counts w
  WHERE max_days = (SELECT MAX(max_days) FROM counts x
                    WHERE x.country_id = w.country_id AND x.chart = w.chart AND x.year = w.year)
)
SELECT r.country || ',' || w.chart || ',' || CAST(w.year AS VARCHAR) || ',' || COALESCE(a.artist, '') || ',' || CAST(w.max_days AS VARCHAR) AS line
FROM winners w
JOIN regions r ON r.country_id = w.country_id
JOIN chart_artist_mapping m ON m.song_id = w.song_id
JOIN artists a ON a.artist_id = m.artist_id
ORDER BY r.country, w.chart, w.year, a.artist NULLS FIRST
