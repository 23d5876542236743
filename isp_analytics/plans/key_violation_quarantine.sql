-- Rows quarantined per table, row key and rule: NULL keys, over-long text, broken references,
-- keys held by differing rows (every copy) and identical copies beyond the first.
WITH subscriber_keys AS (
  SELECT customer_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (customer_id, first_name, last_name, email, phone_number, date_of_birth, street, house_number, apartment, city, postal_code, full_name)) AS variants FROM subscriber GROUP BY customer_id),
subscriber_flags AS (
  SELECT 'subscriber' AS table_name, CAST(r.customer_id AS VARCHAR) AS row_key, r.customer_id IS NULL AS null_key,
         COALESCE(length(first_name) > 255 OR length(last_name) > 255 OR length(email) > 255 OR length(phone_number) > 20 OR length(street) > 255 OR length(house_number) > 10 OR length(apartment) > 10 OR length(city) > 100 OR length(postal_code) > 20 OR length(full_name) > 512, false) AS too_long, COALESCE(false, false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM subscriber r JOIN subscriber_keys s ON r.customer_id IS NOT DISTINCT FROM s.k),
tariff_plan_keys AS (
  SELECT plan_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (plan_id, plan_name, price, speed, description)) AS variants FROM tariff_plan GROUP BY plan_id),
tariff_plan_flags AS (
  SELECT 'tariff_plan' AS table_name, CAST(r.plan_id AS VARCHAR) AS row_key, r.plan_id IS NULL AS null_key,
         COALESCE(length(plan_name) > 255, false) AS too_long, COALESCE(false, false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM tariff_plan r JOIN tariff_plan_keys s ON r.plan_id IS NOT DISTINCT FROM s.k),
job_position_keys AS (
  SELECT position_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (position_id, position_name)) AS variants FROM job_position GROUP BY position_id),
job_position_flags AS (
  SELECT 'job_position' AS table_name, CAST(r.position_id AS VARCHAR) AS row_key, r.position_id IS NULL AS null_key,
         COALESCE(length(position_name) > 255, false) AS too_long, COALESCE(false, false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM job_position r JOIN job_position_keys s ON r.position_id IS NOT DISTINCT FROM s.k),
employee_keys AS (
  SELECT employee_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (employee_id, first_name, last_name, position_id, email, phone_number)) AS variants FROM employee GROUP BY employee_id),
employee_flags AS (
  SELECT 'employee' AS table_name, CAST(r.employee_id AS VARCHAR) AS row_key, r.employee_id IS NULL AS null_key,
         COALESCE(length(first_name) > 255 OR length(last_name) > 255 OR length(email) > 255 OR length(phone_number) > 20, false) AS too_long, COALESCE((position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_position WHERE position_id IS NOT NULL)), false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM employee r JOIN employee_keys s ON r.employee_id IS NOT DISTINCT FROM s.k),
equipment_keys AS (
  SELECT equipment_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (equipment_id, equipment_name, serial_number, model, purchase_date, location)) AS variants FROM equipment GROUP BY equipment_id),
equipment_flags AS (
  SELECT 'equipment' AS table_name, CAST(r.equipment_id AS VARCHAR) AS row_key, r.equipment_id IS NULL AS null_key,
         COALESCE(length(equipment_name) > 255 OR length(serial_number) > 255 OR length(model) > 255 OR length(location) > 255, false) AS too_long, COALESCE(false, false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM equipment r JOIN equipment_keys s ON r.equipment_id IS NOT DISTINCT FROM s.k),
application_keys AS (
  SELECT application_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (application_id, customer_id, plan_id, application_date, application_status_id, employee_id)) AS variants FROM application GROUP BY application_id),
application_flags AS (
  SELECT 'application' AS table_name, CAST(r.application_id AS VARCHAR) AS row_key, r.application_id IS NULL AS null_key,
         COALESCE(false, false) AS too_long, COALESCE((customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber WHERE customer_id IS NOT NULL)) OR (plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM tariff_plan WHERE plan_id IS NOT NULL)) OR (application_status_id IS NOT NULL AND application_status_id NOT IN (1, 2, 3, 4)), false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM application r JOIN application_keys s ON r.application_id IS NOT DISTINCT FROM s.k),
service_connection_keys AS (
  SELECT connection_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (connection_id, application_id, connection_date, disconnection_date, connection_status_id)) AS variants FROM service_connection GROUP BY connection_id),
service_connection_flags AS (
  SELECT 'service_connection' AS table_name, CAST(r.connection_id AS VARCHAR) AS row_key, r.connection_id IS NULL AS null_key,
         COALESCE(false, false) AS too_long, COALESCE((application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL)) OR (connection_status_id IS NOT NULL AND connection_status_id NOT IN (1, 2, 3)), false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM service_connection r JOIN service_connection_keys s ON r.connection_id IS NOT DISTINCT FROM s.k),
payment_keys AS (
  SELECT payment_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (payment_id, application_id, payment_date, amount, payment_method, recorded_at)) AS variants FROM payment GROUP BY payment_id),
payment_flags AS (
  SELECT 'payment' AS table_name, CAST(r.payment_id AS VARCHAR) AS row_key, r.payment_id IS NULL AS null_key,
         COALESCE(length(payment_method) > 50, false) AS too_long, COALESCE((application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL)), false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM payment r JOIN payment_keys s ON r.payment_id IS NOT DISTINCT FROM s.k),
connection_equipment_keys AS (
  SELECT connection_equipment_id AS k, COUNT(*) AS copies, COUNT(DISTINCT (connection_equipment_id, connection_id, equipment_id)) AS variants FROM connection_equipment GROUP BY connection_equipment_id),
connection_equipment_flags AS (
  SELECT 'connection_equipment' AS table_name, CAST(r.connection_equipment_id AS VARCHAR) AS row_key, r.connection_equipment_id IS NULL AS null_key,
         COALESCE(false, false) AS too_long, COALESCE((connection_id IS NOT NULL AND connection_id NOT IN (SELECT connection_id FROM service_connection WHERE connection_id IS NOT NULL)) OR (equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment WHERE equipment_id IS NOT NULL)), false) AS orphan,
         s.k IS NOT NULL AND s.variants > 1 AS differing, s.k IS NOT NULL AND s.variants = 1 AND s.copies > 1 AS copied, s.copies
  FROM connection_equipment r JOIN connection_equipment_keys s ON r.connection_equipment_id IS NOT DISTINCT FROM s.k),
quarantined AS (
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM subscriber_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM subscriber_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM subscriber_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM subscriber_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM subscriber_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM tariff_plan_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM tariff_plan_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM tariff_plan_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM tariff_plan_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM tariff_plan_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM job_position_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM job_position_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM job_position_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM job_position_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM job_position_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM employee_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM employee_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM employee_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM employee_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM employee_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM equipment_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM equipment_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM equipment_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM equipment_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM equipment_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM application_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM application_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM application_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM application_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM application_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM service_connection_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM service_connection_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM service_connection_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM service_connection_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM service_connection_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM payment_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM payment_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM payment_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM payment_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM payment_flags WHERE copied
  UNION ALL
  SELECT table_name, row_key, 'null_key' AS rule, 1 AS n FROM connection_equipment_flags WHERE null_key
  UNION ALL SELECT table_name, row_key, 'length', 1 FROM connection_equipment_flags WHERE too_long
  UNION ALL SELECT table_name, row_key, 'orphan', 1 FROM connection_equipment_flags WHERE orphan
  UNION ALL SELECT table_name, row_key, 'duplicate_key', 1 FROM connection_equipment_flags WHERE differing
  UNION ALL SELECT DISTINCT table_name, row_key, 'duplicate_key', copies - 1 FROM connection_equipment_flags WHERE copied)
SELECT table_name, row_key, rule, SUM(n) AS row_count FROM quarantined GROUP BY table_name, row_key, rule
