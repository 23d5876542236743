-- Samples with positive y.
SELECT x, y FROM sine_sample WHERE y > 0
