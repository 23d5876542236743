-- Distinct on-time payments and their amounts per payment day.
WITH on_time AS (
  SELECT DISTINCT payment_id, payment_date, amount FROM payment
  WHERE payment_date IS NOT NULL AND recorded_at < CAST(payment_date + INTERVAL 8 DAY AS TIMESTAMP))
SELECT payment_date AS day, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS revenue
FROM on_time GROUP BY payment_date
