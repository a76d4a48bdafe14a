-- Each charted song with its smallest title and its distinct existing artists by id.
WITH songs AS (
  SELECT song_id, MIN(song) AS title FROM charts GROUP BY song_id
), links AS (
  SELECT DISTINCT m.song_id, m.artist_id FROM chart_artist_mapping m
  WHERE m.artist_id IN (SELECT artist_id FROM artists)
)
SELECT s.song_id, s.title,
       COALESCE(list(l.artist_id ORDER BY l.artist_id) FILTER (WHERE l.artist_id IS NOT NULL), []) AS artist_ids,
       COALESCE(list(a.artist ORDER BY l.artist_id) FILTER (WHERE l.artist_id IS NOT NULL), []) AS artists
FROM songs s LEFT JOIN links l ON l.song_id = s.song_id
LEFT JOIN artists a ON a.artist_id = l.artist_id
GROUP BY s.song_id, s.title
