-- Per month, No. 1 top200 streams and distinct days with such rows.
SELECT CAST(year(chart_date) AS INTEGER) AS year, CAST(month(chart_date) AS INTEGER) AS month,
       CAST(SUM(num_streams) AS BIGINT) AS streams, COUNT(DISTINCT chart_date) AS days
FROM charts WHERE chart = 'top200' AND chart_pos = 1 GROUP BY 1, 2
