-- Customers whose last two dated applications name different known plans.
WITH ranked AS (
  SELECT customer_id, plan_id, application_date,
         row_number() OVER (PARTITION BY customer_id ORDER BY application_date DESC, application_id DESC) AS n
  FROM application WHERE application_date IS NOT NULL)
SELECT s.customer_id, s.full_name, a.application_date AS switch_date, q.plan_name AS old_plan, p.plan_name AS new_plan,
       q.price AS old_price, p.price AS new_price, p.price - q.price AS price_change
FROM ranked a JOIN ranked b ON b.customer_id = a.customer_id AND a.n = 1 AND b.n = 2
JOIN tariff_plan p ON p.plan_id = a.plan_id JOIN tariff_plan q ON q.plan_id = b.plan_id
JOIN subscriber s ON s.customer_id = a.customer_id
WHERE a.plan_id <> b.plan_id
