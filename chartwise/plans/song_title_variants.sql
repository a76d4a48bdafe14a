-- Songs with two or more distinct titles, and titles used by two or more songs.
SELECT 'song' AS kind, song_id, MIN(song) AS name, COUNT(DISTINCT song) AS n
FROM charts WHERE song IS NOT NULL GROUP BY song_id HAVING COUNT(DISTINCT song) >= 2
UNION ALL
SELECT 'title', CAST(NULL AS BIGINT), song, COUNT(DISTINCT song_id)
FROM charts WHERE song IS NOT NULL GROUP BY song HAVING COUNT(DISTINCT song_id) >= 2
