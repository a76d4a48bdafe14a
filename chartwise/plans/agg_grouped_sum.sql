-- top200 streams per year and month.
SELECT CAST(year(chart_date) AS INTEGER) AS year, CAST(month(chart_date) AS INTEGER) AS month,
       CAST(SUM(num_streams) AS BIGINT) AS streams
FROM charts WHERE chart = 'top200' GROUP BY 1, 2
