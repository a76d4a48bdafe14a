-- Components of existing artists linked by shared songs, by reachability:
-- each artist's component is the smallest artist id it can reach.
WITH RECURSIVE links AS (
  SELECT DISTINCT m.song_id, m.artist_id
  FROM chart_artist_mapping m JOIN artists a ON a.artist_id = m.artist_id
), edges AS (
  SELECT DISTINCT x.artist_id AS s, y.artist_id AS t FROM links x JOIN links y ON x.song_id = y.song_id
), reach(s, t) AS (
  SELECT DISTINCT artist_id, artist_id FROM links
  UNION
  SELECT r.s, e.t FROM reach r JOIN edges e ON e.s = r.t
), comp AS (
  SELECT s AS artist_id, MIN(t) AS component_id FROM reach GROUP BY s
)
SELECT artist_id, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp
