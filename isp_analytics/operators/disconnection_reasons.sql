-- The last request to end each known connection, by reason.
WITH last AS (
  SELECT * FROM service_call c WHERE call_type = 'disconnect_service' AND NOT EXISTS (
    SELECT 1 FROM service_call d WHERE d.call_type = c.call_type AND d.connection_id = c.connection_id AND d.call_id > c.call_id)),
g AS (
  SELECT nullif(lower(trim(l.reason)), '') AS reason, count(*) AS connections, sum(coalesce(p.price, 0)) AS lost_price,
         sum(CAST(l.called_at AS DATE) - s.connection_date) AS days, count(s.connection_date) AS dated
  FROM last l JOIN service_connection s USING (connection_id)
  LEFT JOIN application a ON a.application_id = s.application_id LEFT JOIN tariff_plan p ON p.plan_id = a.plan_id
  GROUP BY 1)
SELECT reason, connections, lost_price,
       CAST(sign(days) * ((200 * abs(days) + nullif(dated, 0)) // (2 * nullif(dated, 0))) AS DECIMAL(20,0)) * 0.01 AS avg_days_served
FROM g
