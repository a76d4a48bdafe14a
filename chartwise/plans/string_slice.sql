-- The fourth comma-separated field of each non-empty line, with its first four and sixth-seventh characters.
SELECT s[4] AS date_text, substring(s[4], 1, 4) AS year_text, substring(s[4], 6, 2) AS month_text
FROM (SELECT string_split(line, ',') AS s FROM chart_lines WHERE line <> '')
