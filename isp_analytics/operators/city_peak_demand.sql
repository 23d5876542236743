-- Every connection on every day it serves before 2024-01-01, added up per city and day; the fastest day of each month wins.
WITH served AS (
  SELECT s.city, coalesce(t.speed, 0) AS speed,
         unnest(generate_series(CAST(c.connection_date AS TIMESTAMP),
                CAST(least(coalesce(c.disconnection_date, DATE '2023-12-31'), DATE '2023-12-31') AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM service_connection c LEFT JOIN application a USING (application_id)
  LEFT JOIN tariff_plan t ON t.plan_id = a.plan_id LEFT JOIN subscriber s ON s.customer_id = a.customer_id
  WHERE c.disconnection_date IS NOT NULL OR c.connection_status_id = 1),
days AS (SELECT city, CAST(day AS DATE) AS day, sum(speed) AS speed, count(*) AS connections FROM served GROUP BY 1, 2)
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, CAST(speed AS BIGINT) AS peak_speed, day AS peak_day, connections
FROM days QUALIFY row_number() OVER (PARTITION BY city, date_trunc('month', day) ORDER BY speed DESC, day) = 1
