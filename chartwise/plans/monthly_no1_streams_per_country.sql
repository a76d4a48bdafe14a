-- Per known country and month, No. 1 top200 streams over distinct days.
SELECT r.country, CAST(year(c.chart_date) AS INTEGER) AS year, CAST(month(c.chart_date) AS INTEGER) AS month,
       CAST(SUM(c.num_streams) AS DOUBLE) / COUNT(DISTINCT c.chart_date) AS mean_daily_streams
FROM charts c JOIN regions r ON r.country_id = c.country_id
WHERE c.chart = 'top200' AND c.chart_pos = 1
GROUP BY r.country, c.country_id, 2, 3
