-- One outcome per logged call when every call is applied in call order.
WITH ca AS (
  SELECT call_id, call_type,
         (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM subscriber))
         OR (plan_id IS NOT NULL AND plan_id NOT IN (SELECT plan_id FROM tariff_plan)) AS failed
  FROM service_call WHERE call_type = 'create_application'),
new_app AS (
  SELECT call_id, (SELECT COALESCE(MAX(application_id), 0) FROM application) + ROW_NUMBER() OVER (ORDER BY call_id) AS new_id
  FROM ca WHERE NOT failed),
app_idx AS (
  SELECT application_id AS id, CAST(NULL AS BIGINT) AS created_by FROM application
  UNION ALL SELECT new_id, call_id FROM new_app),
upd AS (
  SELECT c.call_id, c.call_type, c.new_status_id,
         EXISTS (SELECT 1 FROM app_idx i WHERE i.id = c.application_id AND (i.created_by IS NULL OR i.created_by < c.call_id)) AS found
  FROM service_call c WHERE c.call_type = 'update_application_status'),
elements AS (SELECT call_id, unnest(equipment_ids) AS e FROM service_call WHERE call_type = 'create_connection'),
bad_items AS (SELECT DISTINCT call_id FROM elements WHERE e IS NULL OR e NOT IN (SELECT equipment_id FROM equipment)),
cc AS (
  SELECT c.call_id, c.call_type,
         c.equipment_ids IS NULL
         OR (c.application_id IS NOT NULL AND NOT EXISTS (
               SELECT 1 FROM app_idx i WHERE i.id = c.application_id AND (i.created_by IS NULL OR i.created_by < c.call_id)))
         OR c.call_id IN (SELECT call_id FROM bad_items) AS failed
  FROM service_call c WHERE c.call_type = 'create_connection'),
new_conn AS (
  SELECT call_id, (SELECT COALESCE(MAX(connection_id), 0) FROM service_connection) + ROW_NUMBER() OVER (ORDER BY call_id) AS new_id
  FROM cc WHERE NOT failed),
conn_idx AS (
  SELECT connection_id AS id, CAST(NULL AS BIGINT) AS created_by FROM service_connection
  UNION ALL SELECT new_id, call_id FROM new_conn),
dis AS (
  SELECT c.call_id, c.call_type,
         EXISTS (SELECT 1 FROM conn_idx i WHERE i.id = c.connection_id AND (i.created_by IS NULL OR i.created_by < c.call_id)) AS found
  FROM service_call c WHERE c.call_type = 'disconnect_service'),
pay AS (
  SELECT c.call_id, c.call_type,
         c.application_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM app_idx i WHERE i.id = c.application_id AND (i.created_by IS NULL OR i.created_by < c.call_id)) AS failed
  FROM service_call c WHERE c.call_type = 'register_payment'),
new_pay AS (
  SELECT call_id, (SELECT COALESCE(MAX(payment_id), 0) FROM payment) + ROW_NUMBER() OVER (ORDER BY call_id) AS new_id
  FROM pay WHERE NOT failed)
SELECT ca.call_id, ca.call_type, n.new_id, CAST(NULL AS BOOLEAN) AS found, ca.failed
FROM ca LEFT JOIN new_app n ON ca.call_id = n.call_id
UNION ALL
SELECT call_id, call_type, CAST(NULL AS BIGINT), found,
       found AND new_status_id IS NOT NULL AND new_status_id NOT BETWEEN 1 AND 4
FROM upd
UNION ALL
SELECT cc.call_id, cc.call_type, n.new_id, CAST(NULL AS BOOLEAN), cc.failed
FROM cc LEFT JOIN new_conn n ON cc.call_id = n.call_id
UNION ALL
SELECT call_id, call_type, CAST(NULL AS BIGINT), found, false FROM dis
UNION ALL
SELECT pay.call_id, pay.call_type, n.new_id, CAST(NULL AS BOOLEAN), pay.failed
FROM pay LEFT JOIN new_pay n ON pay.call_id = n.call_id
UNION ALL
SELECT call_id, call_type, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), true
FROM service_call
WHERE call_type NOT IN ('create_application', 'update_application_status', 'create_connection', 'disconnect_service', 'register_payment')
