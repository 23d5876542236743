-- Linear roots between neighbouring samples whose y changes sign, and samples with y = 0.
WITH s AS (SELECT x, y, LEAD(x) OVER (ORDER BY x) AS x2, LEAD(y) OVER (ORDER BY x) AS y2
           FROM sine_sample WHERE y IS NOT NULL)
SELECT x AS x_left, x2 AS x_right, x - y * (x2 - x) / (y2 - y) AS root FROM s WHERE y * y2 < 0
UNION ALL
SELECT x, x, x FROM sine_sample WHERE y = 0
