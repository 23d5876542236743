-- Monthly counts and amounts of distinct payments, computed in one pass.
WITH d AS (SELECT DISTINCT payment_id, payment_date, amount FROM payment)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, COUNT(*) AS payments_count,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS total_amount
FROM d GROUP BY 1
