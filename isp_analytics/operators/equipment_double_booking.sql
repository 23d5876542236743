-- Items linked to two or more distinct active connections.
SELECT e.equipment_id, e.equipment_name, e.model, COUNT(DISTINCT c.connection_id) AS active_connections
FROM connection_equipment ce
JOIN service_connection c ON ce.connection_id = c.connection_id AND c.connection_status_id = 1
JOIN equipment e ON ce.equipment_id = e.equipment_id
GROUP BY e.equipment_id, e.equipment_name, e.model
HAVING COUNT(DISTINCT c.connection_id) >= 2
