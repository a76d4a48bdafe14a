-- Each charted song with its existing artists, one row per bridge row.
SELECT m.song_id, m.artist_id, a.artist
FROM (SELECT DISTINCT song_id FROM charts) s
JOIN chart_artist_mapping m ON m.song_id = s.song_id
JOIN artists a ON a.artist_id = m.artist_id
