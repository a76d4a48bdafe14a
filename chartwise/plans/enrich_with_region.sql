-- Chart rows of known countries with the region name.
SELECT c.song_id, c.song, c.chart_pos, c.chart_date, c.country_id, c.chart, c.move, c.num_streams,
       r.country AS region_name
FROM charts c JOIN regions r ON r.country_id = c.country_id
