-- Chart rows with the year of their day.
SELECT *, CAST(year(chart_date) AS INTEGER) AS year FROM charts
