-- End dates on which no other use of the item goes on, with the next use (2024-01-01 if there is none).
WITH uses AS (
  SELECT l.equipment_id, c.connection_date AS b, coalesce(c.disconnection_date, DATE '9999-12-31') AS e
  FROM connection_equipment l JOIN service_connection c USING (connection_id)
  WHERE c.connection_date <= coalesce(c.disconnection_date, DATE '9999-12-31')),
ends AS (
  SELECT DISTINCT equipment_id, e, (SELECT min(n.b) FROM uses n WHERE n.equipment_id = u.equipment_id AND n.b > u.e) AS later
  FROM uses u
  WHERE NOT EXISTS (SELECT 1 FROM uses o WHERE o.equipment_id = u.equipment_id AND o.b <= u.e AND o.e > u.e))
SELECT q.equipment_id, q.equipment_name, q.model, q.location, e AS idle_from, later AS idle_until,
       coalesce(later, DATE '2024-01-01') - e AS idle_days
FROM ends JOIN equipment q USING (equipment_id) WHERE coalesce(later, DATE '2024-01-01') > e
