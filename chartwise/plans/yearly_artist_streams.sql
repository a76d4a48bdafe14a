-- Per year and artist id: top200 streams with full credit per bridge row.
SELECT CAST(year(c.chart_date) AS INTEGER) AS year, m.artist_id,
       CAST(SUM(c.num_streams) AS BIGINT) AS total_streams, COUNT(*) AS entries,
       CAST(SUM(c.num_streams) AS DOUBLE) / 69 AS average_streams
FROM charts c JOIN chart_artist_mapping m ON m.song_id = c.song_id
WHERE c.chart = 'top200'
GROUP BY 1, 2
