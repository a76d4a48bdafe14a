-- Top200 streams per day and country, with the share of country 0's day total.
WITH d AS (
  SELECT chart_date, country_id, CAST(SUM(num_streams) AS BIGINT) AS streams, COUNT(*) AS entries
  FROM charts WHERE chart = 'top200' GROUP BY 1, 2
)
SELECT d.chart_date, d.country_id, d.streams, d.entries,
       CASE WHEN g.streams <> 0 THEN CAST(d.streams AS DOUBLE) / g.streams END AS global_share
FROM d LEFT JOIN d g ON g.chart_date = d.chart_date AND g.country_id = 0
