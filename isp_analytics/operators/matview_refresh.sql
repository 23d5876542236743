-- The stored result after one refresh: samples with x above 10.
SELECT x, y FROM sine_sample WHERE x > 10
