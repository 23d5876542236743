-- Charged months up to 2024-01-01 against the balance of payments on every day with one.
WITH served AS (
  SELECT application_id, connection_date AS b, least(coalesce(disconnection_date,
         CASE WHEN connection_status_id = 1 THEN DATE '2024-01-01' END), CASE WHEN disconnection_date IS NOT NULL OR connection_status_id = 1 THEN DATE '2024-01-01' END) AS e
  FROM service_connection),
months AS (SELECT CAST(m AS DATE) AS month FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) t(m)),
charges AS (
  SELECT s.application_id, m.month, count(*) AS connections, sum(p.price) AS charged
  FROM served s JOIN months m ON s.b <= s.e AND m.month >= date_trunc('month', s.b) AND m.month <= s.e
  JOIN application a USING (application_id) JOIN tariff_plan p ON p.plan_id = a.plan_id AND p.price > 0 GROUP BY 1, 2),
due AS (SELECT *, sum(charged) OVER (PARTITION BY application_id ORDER BY month) AS upto FROM charges),
days AS (
  SELECT application_id, coalesce(payment_date, CAST(recorded_at AS DATE)) AS day, sum(coalesce(amount, 0)) AS amount
  FROM (SELECT DISTINCT * FROM payment) x WHERE coalesce(payment_date, CAST(recorded_at AS DATE)) <= DATE '2024-01-01' GROUP BY 1, 2),
balance AS (SELECT application_id, day, sum(amount) OVER (PARTITION BY application_id ORDER BY day) AS total FROM days),
final AS (SELECT application_id, sum(amount) AS total FROM days GROUP BY 1),
uncovered AS (
  SELECT d.application_id, d.month, max(b.day) AS day FROM due d JOIN balance b ON b.application_id = d.application_id AND b.total < d.upto GROUP BY 1, 2),
paid AS (
  SELECT d.application_id, d.month, min(b.day) AS paid_on
  FROM due d LEFT JOIN uncovered u USING (application_id, month)
  JOIN balance b ON b.application_id = d.application_id AND b.day > coalesce(u.day, DATE '0001-01-01') GROUP BY 1, 2),
settled AS (
  SELECT d.*, greatest(0, least(d.charged, coalesce(f.total, 0) - (d.upto - d.charged))) AS settled
  FROM due d LEFT JOIN final f USING (application_id))
SELECT s.application_id, s.month, s.connections, s.charged, s.settled, s.charged - s.settled AS outstanding, p.paid_on
FROM settled s LEFT JOIN paid p USING (application_id, month)
