-- The first comma-separated field of each non-empty line, as an integer when it is one.
SELECT s[1] AS text,
       CASE WHEN regexp_full_match(s[1], '-?[0-9]+') THEN TRY_CAST(s[1] AS BIGINT) END AS song_id
FROM (SELECT string_split(line, ',') AS s FROM chart_lines WHERE line <> '')
