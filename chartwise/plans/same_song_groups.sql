WITH RECURSIVE credits AS (
  SELECT DISTINCT c.song_id, regexp_replace(trim(lower(c.song), ' '), ' +', ' ', 'g') AS title, m.artist_id
  FROM charts c JOIN chart_artist_mapping m ON m.song_id = c.song_id
), pairs AS (
  SELECT DISTINCT a.song_id AS a, b.song_id AS b
  FROM credits a JOIN credits b ON a.title = b.title AND a.artist_id = b.artist_id
  WHERE a.title <> ''
), reached AS (
  SELECT DISTINCT song_id AS a, song_id AS b FROM charts
  UNION
  SELECT r.a, p.b FROM reached r JOIN pairs p ON p.a = r.b
)
SELECT a AS song_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
