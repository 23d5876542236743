-- Subscribers connected through shared normalised emails or last ten phone digits, with group id and size.
WITH RECURSIVE keys AS (
  SELECT customer_id, 'e:' || e AS k FROM (
    SELECT customer_id, lower(regexp_replace(email, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS e
    FROM subscriber) t WHERE e IS NOT NULL AND e <> ''
  UNION ALL
  SELECT customer_id, 'p:' || right(d, 10) FROM (
    SELECT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d FROM subscriber) t WHERE length(d) >= 10),
edges AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS customer_id, MIN(dst) AS group_id, COUNT(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING COUNT(DISTINCT dst) >= 2
