-- The exported lines: every sample numbered in ascending x.
SELECT ROW_NUMBER() OVER (ORDER BY x) AS position, x, y FROM sine_sample
