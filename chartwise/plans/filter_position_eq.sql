-- Rows at position 1.
SELECT * FROM charts WHERE chart_pos = 1
