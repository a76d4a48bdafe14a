-- Deliveries per chart and whole days from midnight UTC of the chart day to arrival.
WITH d AS (
  SELECT DISTINCT file_name, received_at FROM chart_lines
), p AS (
  SELECT regexp_extract(file_name, '^deliveries/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)_([^/]*)\.csv$', 3) AS chart,
         CAST(regexp_extract(file_name, '^deliveries/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)_([^/]*)\.csv$', 1) AS DATE) AS day,
         received_at
  FROM d WHERE regexp_matches(file_name, '^deliveries/([0-9]{4}-[0-9]{2}-[0-9]{2})/([0-9]+)_([^/]*)\.csv$')
)
SELECT chart,
       CAST(floor((epoch_us(received_at) - CAST(day - DATE '1970-01-01' AS BIGINT) * 86400000000) / 86400000000.0) AS INTEGER) AS delay_days,
       COUNT(*) AS deliveries
FROM p GROUP BY 1, 2
