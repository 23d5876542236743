-- Null and repeated key values of every table.
SELECT 'subscriber' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN customer_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM subscriber GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'tariff_plan' AS table_name, CAST(plan_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN plan_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM tariff_plan GROUP BY plan_id HAVING plan_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'job_position' AS table_name, CAST(position_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN position_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM job_position GROUP BY position_id HAVING position_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'employee' AS table_name, CAST(employee_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN employee_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM employee GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'equipment' AS table_name, CAST(equipment_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN equipment_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM equipment GROUP BY equipment_id HAVING equipment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'application' AS table_name, CAST(application_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN application_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM application GROUP BY application_id HAVING application_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'service_connection' AS table_name, CAST(connection_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN connection_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM service_connection GROUP BY connection_id HAVING connection_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'payment' AS table_name, CAST(payment_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN payment_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM payment GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'connection_equipment' AS table_name, CAST(connection_equipment_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN connection_equipment_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM connection_equipment GROUP BY connection_equipment_id HAVING connection_equipment_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'service_call' AS table_name, CAST(call_id AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN call_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM service_call GROUP BY call_id HAVING call_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'sine_sample' AS table_name, CAST(x AS VARCHAR) AS key_value, COUNT(*) AS row_count,
       CASE WHEN x IS NULL THEN 'null' ELSE 'duplicate' END AS violation
FROM sine_sample GROUP BY x HAVING x IS NULL OR COUNT(*) > 1
