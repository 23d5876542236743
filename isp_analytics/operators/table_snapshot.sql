-- A snapshot holds the samples as they were.
SELECT x, y FROM sine_sample
