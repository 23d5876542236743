-- Connections per start month and how many ended within 30, 90 and 180 days, once those have passed for all by 2024-01-01.
WITH c AS (
  SELECT CAST(date_trunc('month', connection_date) AS DATE) AS cohort_month, disconnection_date - connection_date AS days
  FROM service_connection WHERE connection_date IS NOT NULL),
g AS (
  SELECT cohort_month, DATE '2024-01-01' - last_day(cohort_month) AS age, COUNT(*) AS connections,
         COUNT(*) FILTER (WHERE days <= 30) AS n30, COUNT(*) FILTER (WHERE days <= 90) AS n90, COUNT(*) FILTER (WHERE days <= 180) AS n180
  FROM c GROUP BY 1)
SELECT cohort_month, connections, CASE WHEN age > 30 THEN n30 END AS ended_30, CASE WHEN age > 90 THEN n90 END AS ended_90,
       CASE WHEN age > 180 THEN n180 END AS ended_180,
       CASE WHEN age > 90 THEN CAST((CAST(n90 AS HUGEINT) * 20000 + connections) // (2 * connections) AS DECIMAL(20,0)) * 0.01 END AS ended_90_pct
FROM g
