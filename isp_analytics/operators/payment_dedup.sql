-- The distinct payment rows.
SELECT DISTINCT * FROM payment
