-- Rows of the viral50 chart.
SELECT * FROM charts WHERE chart = 'viral50'
