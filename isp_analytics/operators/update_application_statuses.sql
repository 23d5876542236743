-- The application table after applying the logged status changes in call order.
WITH req AS (
  SELECT call_id, application_id, new_status_id FROM service_call
  WHERE call_type = 'update_application_status' AND (new_status_id IS NULL OR new_status_id BETWEEN 1 AND 4)),
last AS (
  SELECT application_id, new_status_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY application_id ORDER BY call_id DESC) AS rn FROM req) t
  WHERE rn = 1)
SELECT a.application_id, a.customer_id, a.plan_id, a.application_date,
       CASE WHEN l.application_id IS NOT NULL THEN l.new_status_id ELSE a.application_status_id END AS application_status_id,
       a.employee_id
FROM application a LEFT JOIN last l ON a.application_id = l.application_id
