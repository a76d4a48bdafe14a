-- Distinct chart rows.
SELECT DISTINCT * FROM charts
