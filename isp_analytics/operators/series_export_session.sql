-- The rows stored from the exported CSV: samples with x above 10.
SELECT x, y FROM sine_sample WHERE x > 10
