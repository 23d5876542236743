-- The application table after applying the logged create requests in call order.
WITH req AS (
  SELECT * FROM service_call
  WHERE call_type = 'create_application'
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM subscriber))
    AND (plan_id IS NULL OR plan_id IN (SELECT plan_id FROM tariff_plan))),
base AS (SELECT COALESCE(MAX(application_id), 0) AS m FROM application)
SELECT application_id, customer_id, plan_id, application_date, application_status_id, employee_id FROM application
UNION ALL
SELECT base.m + ROW_NUMBER() OVER (ORDER BY call_id), customer_id, plan_id, CAST(called_at AS DATE), 1, employee_id
FROM req CROSS JOIN base
