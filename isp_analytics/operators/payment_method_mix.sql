-- Distinct payments and amounts per month and normalised payment method, with the share of the month.
WITH p AS (
  SELECT DISTINCT payment_id, payment_date, amount,
         CASE lower(trim(payment_method)) WHEN 'карта' THEN 'card' WHEN 'наличные' THEN 'cash'
              ELSE lower(trim(payment_method)) END AS payment_method
  FROM payment),
g AS (
  SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method, COUNT(*) AS payments,
         CAST(SUM(amount) AS DECIMAL(20,2)) AS amount
  FROM p GROUP BY 1, 2),
t AS (SELECT *, SUM(amount) OVER (PARTITION BY month) AS total FROM g)
SELECT month, payment_method, payments, amount,
       CAST(CAST(sign(n) * ((2 * abs(n) + NULLIF(d, 0)) // (2 * NULLIF(d, 0))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2)) AS amount_share_pct
FROM (SELECT *, CAST(amount * 1000000 AS HUGEINT) AS n, CAST(total * 100 AS HUGEINT) AS d FROM t) x
