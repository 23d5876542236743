-- Calls that resend an earlier call (same type and payload, 0 to 60 seconds later), each with the first call of its chain.
WITH RECURSIVE edges AS (
  SELECT b.call_id AS b, a.call_id AS a
  FROM service_call b JOIN service_call a
    ON a.call_type = b.call_type AND a.call_id < b.call_id
   AND a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.plan_id IS NOT DISTINCT FROM b.plan_id
   AND a.employee_id IS NOT DISTINCT FROM b.employee_id AND a.application_id IS NOT DISTINCT FROM b.application_id
   AND a.new_status_id IS NOT DISTINCT FROM b.new_status_id AND a.connection_id IS NOT DISTINCT FROM b.connection_id
   AND a.equipment_ids IS NOT DISTINCT FROM b.equipment_ids AND a.reason IS NOT DISTINCT FROM b.reason
   AND a.amount IS NOT DISTINCT FROM b.amount AND a.payment_method IS NOT DISTINCT FROM b.payment_method
  WHERE b.called_at >= a.called_at AND b.called_at <= a.called_at + INTERVAL 60 SECOND),
reach(b, a) AS (SELECT b, a FROM edges UNION SELECT r.b, e.a FROM reach r JOIN edges e ON r.a = e.b)
SELECT b AS call_id, MIN(a) AS original_call_id FROM reach GROUP BY b
