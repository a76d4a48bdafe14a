-- Per daily list: rows, distinct positions, missing, doubled and out-of-range positions.
WITH p AS (
  SELECT chart_date, country_id, chart, chart_pos, COUNT(*) AS c,
         CASE chart WHEN 'top200' THEN 200 WHEN 'viral50' THEN 50 END AS size
  FROM charts GROUP BY 1, 2, 3, 4
)
SELECT chart_date, country_id, chart, CAST(SUM(c) AS BIGINT) AS n_rows, COUNT(*) AS distinct_positions,
       CAST(MAX(size) - COUNT(*) FILTER (WHERE chart_pos BETWEEN 1 AND size) AS BIGINT) AS missing_positions,
       COUNT(*) FILTER (WHERE c > 1) AS doubled_positions,
       CAST(COALESCE(SUM(c) FILTER (WHERE chart_pos < 1 OR chart_pos > size), 0) AS BIGINT) AS out_of_range
FROM p GROUP BY 1, 2, 3
