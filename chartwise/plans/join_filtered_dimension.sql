-- Chart rows of the regions named Greece.
SELECT * FROM charts WHERE country_id IN (SELECT country_id FROM regions WHERE country = 'Greece')
