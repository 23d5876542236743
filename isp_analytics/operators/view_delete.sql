-- The samples left after deleting, through the positive view, those with 2 < x < 8.
SELECT x, y FROM sine_sample WHERE NOT COALESCE(y > 0 AND x > 2 AND x < 8, false)
