-- Non-empty delivered lines split at every comma into eight text columns.
SELECT s[1] AS c1, s[2] AS c2, s[3] AS c3, s[4] AS c4, s[5] AS c5, s[6] AS c6, s[7] AS c7, s[8] AS c8
FROM (SELECT string_split(line, ',') AS s FROM chart_lines WHERE line <> '')
