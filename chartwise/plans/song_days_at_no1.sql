-- Per song, country and chart: distinct No. 1 days, No. 1 rows, first and last day.
SELECT song_id, country_id, chart, COUNT(DISTINCT chart_date) AS days_at_no1, COUNT(*) AS entries,
       MIN(chart_date) AS first_day, MAX(chart_date) AS last_day
FROM charts WHERE chart_pos = 1 GROUP BY 1, 2, 3
