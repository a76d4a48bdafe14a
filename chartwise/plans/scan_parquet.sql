-- The chart table.
SELECT * FROM charts
