-- The sink after the whole stream: one row per payment id.
SELECT DISTINCT * FROM payment
