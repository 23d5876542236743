-- Samples within 0.0013 of zero, x at 15 significant digits rounded to 2 places.
SELECT CAST(round(CAST(printf('%.14e', x) AS DECIMAL(38,18)), 2) AS DECIMAL(20,2)) AS x
FROM sine_sample WHERE abs(y) < 0.0013
