-- The payments booked by the logged payment requests, numbered in call order.
WITH req AS (
  SELECT * FROM service_call
  WHERE call_type = 'register_payment'
    AND (application_id IS NULL OR application_id IN (SELECT application_id FROM application))),
base AS (SELECT COALESCE(MAX(payment_id), 0) AS m FROM payment)
SELECT base.m + ROW_NUMBER() OVER (ORDER BY call_id) AS payment_id, call_id, application_id,
       CAST(called_at AS DATE) AS payment_date, amount, payment_method, called_at AS recorded_at
FROM req CROSS JOIN base
