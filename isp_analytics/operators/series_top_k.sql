-- The ten samples with the smallest x.
SELECT ROW_NUMBER() OVER (ORDER BY x) AS position, x, y FROM (SELECT x, y FROM sine_sample ORDER BY x LIMIT 10) t
