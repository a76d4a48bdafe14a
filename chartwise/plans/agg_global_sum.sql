-- Streams over the whole chart table.
SELECT CAST(SUM(num_streams) AS BIGINT) AS total_streams FROM charts
