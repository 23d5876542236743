-- Every sample with y recomputed as sin(x).
SELECT x, sin(x) AS y FROM sine_sample
