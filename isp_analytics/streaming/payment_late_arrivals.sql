-- Payments recorded at or after midnight starting the eighth day after their payment date.
SELECT DISTINCT payment_id, payment_date, recorded_at,
       CAST(CAST(recorded_at AS DATE) - payment_date AS INTEGER) AS delay_days
FROM payment
WHERE payment_date IS NOT NULL AND recorded_at >= CAST(payment_date + INTERVAL 8 DAY AS TIMESTAMP)
