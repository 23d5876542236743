-- Each payment once, with the city and plan of its application, totalled over every combination of the three columns.
WITH paid AS (
  SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, s.city, a.plan_id, a.customer_id, p.amount
  FROM (SELECT DISTINCT * FROM payment) p LEFT JOIN application a USING (application_id) LEFT JOIN subscriber s ON s.customer_id = a.customer_id)
SELECT month, city, plan_id, grouping(month) = 1 AS all_months, grouping(city) = 1 AS all_cities, grouping(plan_id) = 1 AS all_plans,
       count(*) AS payments, count(DISTINCT customer_id) AS paying_customers, sum(amount) AS revenue
FROM paid GROUP BY CUBE (month, city, plan_id)
