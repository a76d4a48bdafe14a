WITH daily AS (
  SELECT song_id, country_id, chart_date, CAST(sum(num_streams) AS BIGINT) AS streams
  FROM (SELECT DISTINCT * FROM charts WHERE chart = 'top200' AND num_streams IS NOT NULL)
  GROUP BY song_id, country_id, chart_date
), judged AS (
  SELECT *, median(streams) OVER earlier AS usual, count(*) OVER earlier AS n
  FROM daily
  WINDOW earlier AS (PARTITION BY song_id, country_id ORDER BY chart_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT song_id, country_id, chart_date, streams, CAST(usual AS BIGINT) AS usual, streams / nullif(usual, 0) AS ratio
FROM judged
WHERE n = 7 AND streams > 0 AND streams >= 3 * usual
