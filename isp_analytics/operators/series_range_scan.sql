-- Samples with x strictly above 10.
SELECT x, y FROM sine_sample WHERE x > 10
