SELECT catalog_order, letter,
    row_number() OVER (PARTITION BY letter ORDER BY catalog_order) AS position,
    drink_name, glass_name
FROM (SELECT *, lower(left(drink_name, 1)) AS letter FROM drink_catalog)
WHERE regexp_full_match(letter, '[a-z]')
