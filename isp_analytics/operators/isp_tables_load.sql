-- Every length, key and reference violation of the provider tables.
SELECT 'subscriber' AS table_name, 'customer_id' AS column_name, CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(customer_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM subscriber GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'subscriber', 'first_name', 'length', first_name, COUNT(*) FROM subscriber WHERE length(first_name) > 255 GROUP BY first_name
UNION ALL
SELECT 'subscriber', 'last_name', 'length', last_name, COUNT(*) FROM subscriber WHERE length(last_name) > 255 GROUP BY last_name
UNION ALL
SELECT 'subscriber', 'email', 'length', email, COUNT(*) FROM subscriber WHERE length(email) > 255 GROUP BY email
UNION ALL
SELECT 'subscriber', 'phone_number', 'length', phone_number, COUNT(*) FROM subscriber WHERE length(phone_number) > 20 GROUP BY phone_number
UNION ALL
SELECT 'subscriber', 'street', 'length', street, COUNT(*) FROM subscriber WHERE length(street) > 255 GROUP BY street
UNION ALL
SELECT 'subscriber', 'house_number', 'length', house_number, COUNT(*) FROM subscriber WHERE length(house_number) > 10 GROUP BY house_number
UNION ALL
SELECT 'subscriber', 'apartment', 'length', apartment, COUNT(*) FROM subscriber WHERE length(apartment) > 10 GROUP BY apartment
UNION ALL
SELECT 'subscriber', 'city', 'length', city, COUNT(*) FROM subscriber WHERE length(city) > 100 GROUP BY city
UNION ALL
SELECT 'subscriber', 'postal_code', 'length', postal_code, COUNT(*) FROM subscriber WHERE length(postal_code) > 20 GROUP BY postal_code
UNION ALL
SELECT 'subscriber', 'full_name', 'length', full_name, COUNT(*) FROM subscriber WHERE length(full_name) > 512 GROUP BY full_name
UNION ALL
SELECT 'tariff_plan' AS table_name, 'plan_id' AS column_name, CASE WHEN plan_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(plan_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM tariff_plan GROUP BY plan_id HAVING plan_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'tariff_plan', 'plan_name', 'length', plan_name, COUNT(*) FROM tariff_plan WHERE length(plan_name) > 255 GROUP BY plan_name
UNION ALL
SELECT 'job_position' AS table_name, 'position_id' AS column_name, CASE WHEN position_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(position_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM job_position GROUP BY position_id HAVING position_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'job_position', 'position_name', 'length', position_name, COUNT(*) FROM job_position WHERE length(position_name) > 255 GROUP BY position_name
UNION ALL
SELECT 'employee' AS table_name, 'employee_id' AS column_name, CASE WHEN employee_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(employee_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM employee GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'employee', 'first_name', 'length', first_name, COUNT(*) FROM employee WHERE length(first_name) > 255 GROUP BY first_name
UNION ALL
SELECT 'employee', 'last_name', 'length', last_name, COUNT(*) FROM employee WHERE length(last_name) > 255 GROUP BY last_name
UNION ALL
SELECT 'employee', 'email', 'length', email, COUNT(*) FROM employee WHERE length(email) > 255 GROUP BY email
UNION ALL
SELECT 'employee', 'phone_number', 'length', phone_number, COUNT(*) FROM employee WHERE length(phone_number) > 20 GROUP BY phone_number
UNION ALL
SELECT 'employee', 'position_id', 'orphan', CAST(position_id AS VARCHAR), COUNT(*) FROM employee WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_position WHERE position_id IS NOT NULL) GROUP BY position_id
UNION ALL
SELECT 'equipment' AS table_name, 'equipment_id' AS column_name, CASE WHEN equipment_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(equipment_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM equipment GROUP BY equipment_id HAVING equipment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'equipment', 'equipment_name', 'length', equipment_name, COUNT(*) FROM equipment WHERE length(equipment_name) > 255 GROUP BY equipment_name
UNION ALL
SELECT 'equipment', 'serial_number', 'length', serial_number, COUNT(*) FROM equipment WHERE length(serial_number) > 255 GROUP BY serial_number
UNION ALL
SELECT 'equipment', 'model', 'length', model, COUNT(*) FROM equipment WHERE length(model) > 255 GROUP BY model
UNION ALL
SELECT 'equipment', 'location', 'length', location, COUNT(*) FROM equipment WHERE length(location) > 255 GROUP BY location
UNION ALL
SELECT 'application' AS table_name, 'application_id' AS column_name, CASE WHEN application_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(application_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM application GROUP BY application_id HAVING application_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'application', 'customer_id', 'orphan', CAST(customer_id AS VARCHAR), COUNT(*) FROM application WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'application', 'plan_id', 'orphan', CAST(plan_id AS VARCHAR), COUNT(*) FROM application WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM tariff_plan WHERE plan_id IS NOT NULL) GROUP BY plan_id
UNION ALL
SELECT 'application', 'application_status_id', 'orphan', CAST(application_status_id AS VARCHAR), COUNT(*) FROM application WHERE application_status_id IS NOT NULL AND application_status_id NOT IN (1, 2, 3, 4) GROUP BY application_status_id
UNION ALL
SELECT 'service_connection' AS table_name, 'connection_id' AS column_name, CASE WHEN connection_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(connection_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM service_connection GROUP BY connection_id HAVING connection_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'service_connection', 'application_id', 'orphan', CAST(application_id AS VARCHAR), COUNT(*) FROM service_connection WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL) GROUP BY application_id
UNION ALL
SELECT 'service_connection', 'connection_status_id', 'orphan', CAST(connection_status_id AS VARCHAR), COUNT(*) FROM service_connection WHERE connection_status_id IS NOT NULL AND connection_status_id NOT IN (1, 2, 3) GROUP BY connection_status_id
UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS column_name, CASE WHEN payment_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(payment_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM payment GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payment', 'payment_method', 'length', payment_method, COUNT(*) FROM payment WHERE length(payment_method) > 50 GROUP BY payment_method
UNION ALL
SELECT 'payment', 'application_id', 'orphan', CAST(application_id AS VARCHAR), COUNT(*) FROM payment WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL) GROUP BY application_id
UNION ALL
SELECT 'connection_equipment' AS table_name, 'connection_equipment_id' AS column_name, CASE WHEN connection_equipment_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule,
       CAST(connection_equipment_id AS VARCHAR) AS value, COUNT(*) AS row_count
FROM connection_equipment GROUP BY connection_equipment_id HAVING connection_equipment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'connection_equipment', 'connection_id', 'orphan', CAST(connection_id AS VARCHAR), COUNT(*) FROM connection_equipment WHERE connection_id IS NOT NULL AND connection_id NOT IN (SELECT connection_id FROM service_connection WHERE connection_id IS NOT NULL) GROUP BY connection_id
UNION ALL
SELECT 'connection_equipment', 'equipment_id', 'orphan', CAST(equipment_id AS VARCHAR), COUNT(*) FROM connection_equipment WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment WHERE equipment_id IS NOT NULL) GROUP BY equipment_id
