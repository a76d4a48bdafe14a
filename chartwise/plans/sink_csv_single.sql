-- The monthly No. 1 answer (per month, No. 1 top200 streams over distinct days).
SELECT CAST(year(chart_date) AS INTEGER) AS year,
       CAST(month(chart_date) AS INTEGER) AS month,
       CAST(SUM(num_streams) AS DOUBLE) / COUNT(DISTINCT chart_date) AS mean_number_of_daily_streams_in_no1
FROM charts
WHERE chart = 'top200' AND chart_pos = 1
GROUP BY 1, 2
ORDER BY 1, 2
