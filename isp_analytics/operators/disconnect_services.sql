-- The service_connection table after applying the logged disconnections in call order.
WITH last AS (
  SELECT connection_id, CAST(called_at AS DATE) AS d FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY connection_id ORDER BY call_id DESC) AS rn
    FROM service_call WHERE call_type = 'disconnect_service') t
  WHERE rn = 1)
SELECT c.connection_id, c.application_id, c.connection_date,
       CASE WHEN l.connection_id IS NOT NULL THEN l.d ELSE c.disconnection_date END AS disconnection_date,
       CASE WHEN l.connection_id IS NOT NULL THEN 2 ELSE c.connection_status_id END AS connection_status_id
FROM service_connection c LEFT JOIN last l ON c.connection_id = l.connection_id
