-- Non-null references that name no parent row or valid code.
SELECT 'application' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM application WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'application' AS table_name, 'plan_id' AS column_name, CAST(plan_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM application WHERE plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM tariff_plan WHERE plan_id IS NOT NULL) GROUP BY plan_id
UNION ALL
SELECT 'application' AS table_name, 'application_status_id' AS column_name, CAST(application_status_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM application WHERE application_status_id IS NOT NULL AND application_status_id NOT IN (1, 2, 3, 4) GROUP BY application_status_id
UNION ALL
SELECT 'service_connection' AS table_name, 'application_id' AS column_name, CAST(application_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM service_connection WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL) GROUP BY application_id
UNION ALL
SELECT 'service_connection' AS table_name, 'connection_status_id' AS column_name, CAST(connection_status_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM service_connection WHERE connection_status_id IS NOT NULL AND connection_status_id NOT IN (1, 2, 3) GROUP BY connection_status_id
UNION ALL
SELECT 'payment' AS table_name, 'application_id' AS column_name, CAST(application_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM payment WHERE application_id IS NOT NULL AND application_id NOT IN (SELECT application_id FROM application WHERE application_id IS NOT NULL) GROUP BY application_id
UNION ALL
SELECT 'employee' AS table_name, 'position_id' AS column_name, CAST(position_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM employee WHERE position_id IS NOT NULL AND position_id NOT IN (SELECT position_id FROM job_position WHERE position_id IS NOT NULL) GROUP BY position_id
UNION ALL
SELECT 'connection_equipment' AS table_name, 'connection_id' AS column_name, CAST(connection_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM connection_equipment WHERE connection_id IS NOT NULL AND connection_id NOT IN (SELECT connection_id FROM service_connection WHERE connection_id IS NOT NULL) GROUP BY connection_id
UNION ALL
SELECT 'connection_equipment' AS table_name, 'equipment_id' AS column_name, CAST(equipment_id AS BIGINT) AS value, COUNT(*) AS row_count
FROM connection_equipment WHERE equipment_id IS NOT NULL AND equipment_id NOT IN (SELECT equipment_id FROM equipment WHERE equipment_id IS NOT NULL) GROUP BY equipment_id
