-- Bridge pairs to missing artists, and charting songs without a bridge row.
SELECT 'missing_artist' AS kind, song_id, artist_id, COUNT(*) AS copies
FROM chart_artist_mapping WHERE artist_id NOT IN (SELECT artist_id FROM artists)
GROUP BY 2, 3
UNION ALL
SELECT 'no_artist', song_id, CAST(NULL AS BIGINT), COUNT(*)
FROM charts WHERE song_id NOT IN (SELECT song_id FROM chart_artist_mapping)
GROUP BY 2
