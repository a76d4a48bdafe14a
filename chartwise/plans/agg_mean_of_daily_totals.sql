-- Per month, the mean of the daily No. 1 top200 stream totals.
SELECT CAST(year(chart_date) AS INTEGER) AS year, CAST(month(chart_date) AS INTEGER) AS month,
       AVG(day_streams) AS mean_daily_streams
FROM (SELECT chart_date, SUM(num_streams) AS day_streams FROM charts
      WHERE chart = 'top200' AND chart_pos = 1 GROUP BY chart_date)
GROUP BY 1, 2
