-- Chart rows times bridge rows to existing artists, with the artist name.
SELECT c.song_id, c.song, c.chart_pos, c.chart_date, c.country_id, c.chart, c.move, c.num_streams,
       m.artist_id, a.artist
FROM charts c JOIN chart_artist_mapping m ON m.song_id = c.song_id
JOIN artists a ON a.artist_id = m.artist_id
