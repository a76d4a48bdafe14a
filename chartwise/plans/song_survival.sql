WITH stays AS (
  SELECT country_id, chart, song_id, MIN(chart_date) AS first_day, MAX(chart_date) AS last_day
  FROM charts GROUP BY country_id, chart, song_id
), measured AS (
  SELECT country_id, chart, CAST(last_day - first_day + 1 AS INTEGER) AS days,
         last_day < MAX(last_day) OVER (PARTITION BY country_id, chart) AS has_ended
  FROM stays
), ended_at AS (
  SELECT country_id, chart, days, COUNT(*) AS ended FROM measured WHERE has_ended GROUP BY country_id, chart, days
), risks AS (
  SELECT e.country_id, e.chart, e.days, e.ended,
         (SELECT COUNT(*) FROM measured m WHERE m.country_id = e.country_id AND m.chart = e.chart AND m.days >= e.days) AS at_risk
  FROM ended_at e
)
SELECT country_id, chart, days, at_risk, ended,
       PRODUCT(1 - ended / at_risk) OVER (PARTITION BY country_id, chart ORDER BY days) AS survival
FROM risks
