-- Revenue of every customer on every last day of a month before 2024-01-01, compared with the month before.
WITH months AS (SELECT CAST(m AS DATE) AS month, last_day(m) AS e FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) t(m)),
revenue AS (
  SELECT a.customer_id, m.month, sum(p.price) AS r
  FROM service_connection c JOIN application a USING (application_id) JOIN tariff_plan p ON p.plan_id = a.plan_id AND p.price > 0
  JOIN months m ON c.connection_date <= m.e
   AND coalesce(c.disconnection_date, CASE WHEN c.connection_status_id = 1 THEN DATE '9999-12-31' END) >= m.e
  WHERE a.customer_id IS NOT NULL GROUP BY 1, 2),
firsts AS (SELECT customer_id, min(month) AS first FROM revenue GROUP BY 1),
span AS (SELECT month FROM months WHERE month >= (SELECT min(month) FROM revenue)),
pairs AS (
  SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, coalesce(n.month, CAST(o.month + INTERVAL 1 MONTH AS DATE)) AS month,
         coalesce(n.r, 0) AS r, coalesce(o.r, 0) AS was
  FROM revenue n FULL JOIN revenue o ON o.customer_id = n.customer_id AND CAST(o.month + INTERVAL 1 MONTH AS DATE) = n.month)
SELECT s.month, count(*) FILTER (WHERE r > 0) AS customers, coalesce(sum(was), 0) AS opening,
       coalesce(sum(r) FILTER (WHERE was = 0 AND s.month = first), 0) AS new,
       coalesce(sum(r) FILTER (WHERE was = 0 AND s.month > first), 0) AS returned,
       coalesce(sum(r - was) FILTER (WHERE was > 0 AND r > was), 0) AS grown,
       coalesce(sum(was - r) FILTER (WHERE r > 0 AND r < was), 0) AS shrunk,
       coalesce(sum(was) FILTER (WHERE r = 0), 0) AS lost, coalesce(sum(r), 0) AS closing
FROM span s LEFT JOIN pairs USING (month) LEFT JOIN firsts USING (customer_id) GROUP BY s.month
