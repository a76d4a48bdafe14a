-- Bridge rows of existing artists, with the artist name.
SELECT m.song_id, m.artist_id, a.artist
FROM chart_artist_mapping m JOIN artists a ON a.artist_id = m.artist_id
