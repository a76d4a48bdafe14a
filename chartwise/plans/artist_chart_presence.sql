-- Per existing artist, chart and year: distinct days, distinct countries, best position.
SELECT l.artist_id, a.artist, c.chart, CAST(year(c.chart_date) AS INTEGER) AS year,
       COUNT(DISTINCT c.chart_date) AS days, COUNT(DISTINCT c.country_id) AS countries,
       MIN(c.chart_pos) AS best_pos
FROM charts c
JOIN (SELECT DISTINCT song_id, artist_id FROM chart_artist_mapping) l ON l.song_id = c.song_id
JOIN artists a ON a.artist_id = l.artist_id
GROUP BY 1, 2, 3, 4
