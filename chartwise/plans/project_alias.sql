-- viral50 rows as (country_id, id, title, day).
SELECT country_id, song_id AS id, song AS title, chart_date AS day FROM charts WHERE chart = 'viral50'
