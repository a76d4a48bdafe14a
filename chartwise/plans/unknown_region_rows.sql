-- Chart rows whose country has no region, per country id and chart.
SELECT country_id, chart, COUNT(*) AS n_rows, MIN(chart_date) AS first_day, MAX(chart_date) AS last_day
FROM charts WHERE country_id NOT IN (SELECT country_id FROM regions)
GROUP BY 1, 2
