-- Per country and chart, streams per row.
SELECT country_id, chart, CAST(SUM(num_streams) AS DOUBLE) / COUNT(*) AS streams_per_row
FROM charts GROUP BY 1, 2
