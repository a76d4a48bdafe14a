-- Rows and streams per chart and known country.
SELECT c.chart, r.country, COUNT(*) AS n_rows, CAST(SUM(c.num_streams) AS BIGINT) AS streams
FROM charts c JOIN regions r ON r.country_id = c.country_id
GROUP BY c.chart, r.country
