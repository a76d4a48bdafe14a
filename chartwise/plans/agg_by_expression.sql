-- Rows per year and chart.
SELECT CAST(year(chart_date) AS INTEGER) AS year, chart, COUNT(*) AS n_rows FROM charts GROUP BY 1, 2
