-- Each chart day with its year, month and day of month.
SELECT DISTINCT chart_date, CAST(year(chart_date) AS INTEGER) AS year,
       CAST(month(chart_date) AS INTEGER) AS month, CAST(day(chart_date) AS INTEGER) AS day
FROM charts
