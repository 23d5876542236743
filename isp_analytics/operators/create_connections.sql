-- The connections opened by the logged requests, with their equipment and new link ids.
WITH raw AS (SELECT * FROM service_call WHERE call_type = 'create_connection'),
elements AS (SELECT call_id, unnest(equipment_ids) AS e FROM raw),
bad_items AS (SELECT DISTINCT call_id FROM elements WHERE e IS NULL OR e NOT IN (SELECT equipment_id FROM equipment)),
req AS (
  SELECT * FROM raw
  WHERE equipment_ids IS NOT NULL
    AND (application_id IS NULL OR application_id IN (SELECT application_id FROM application))
    AND call_id NOT IN (SELECT call_id FROM bad_items)),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY call_id) AS rn,
         CAST(COALESCE(SUM(len(equipment_ids)) OVER (ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS before
  FROM req),
base AS (SELECT (SELECT COALESCE(MAX(connection_id), 0) FROM service_connection) AS mc,
                (SELECT COALESCE(MAX(connection_equipment_id), 0) FROM connection_equipment) AS ml)
SELECT base.mc + rn AS connection_id, call_id, application_id, CAST(called_at AS DATE) AS connection_date,
       1 AS connection_status_id, equipment_ids,
       CAST(range(base.ml + before + 1, base.ml + before + len(equipment_ids) + 1) AS BIGINT[]) AS link_ids
FROM numbered CROSS JOIN base
