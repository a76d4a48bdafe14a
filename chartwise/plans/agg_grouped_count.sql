-- viral50 rows per country and song.
SELECT country_id, song_id, COUNT(*) AS n FROM charts WHERE chart = 'viral50' GROUP BY 1, 2
