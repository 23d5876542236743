-- Rows and y range per x bin of width 0.05.
SELECT CAST(floor(x / 0.05) AS BIGINT) AS bin, COUNT(*) AS n, MIN(y) AS y_min, MAX(y) AS y_max
FROM sine_sample GROUP BY 1
