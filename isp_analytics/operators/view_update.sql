-- The samples after negating y through the positive view where y is below 0.5.
SELECT x, CASE WHEN y > 0 AND y < 0.5 THEN -y ELSE y END AS y FROM sine_sample
