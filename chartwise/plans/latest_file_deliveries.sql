-- Per delivered file name: arrivals, first and last arrival, lines of the latest arrival.
WITH d AS (
  SELECT file_name, received_at, COUNT(*) AS lines FROM chart_lines GROUP BY 1, 2
)
SELECT file_name, COUNT(*) AS deliveries, MIN(received_at) AS first_received,
       MAX(received_at) AS last_received, arg_max(lines, received_at) AS lines
FROM d GROUP BY file_name
