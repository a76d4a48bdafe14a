-- Rows at position 1 labelled SAME_POSITION.
SELECT * FROM charts WHERE chart_pos = 1 AND move = 'SAME_POSITION'
