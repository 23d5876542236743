-- Calls per hour and call type, without calls over an hour behind the latest earlier call.
WITH marked AS (
  SELECT *, MAX(called_at) OVER (ORDER BY call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM service_call)
SELECT date_trunc('hour', called_at) AS hour_start, call_type, COUNT(*) AS calls
FROM marked
WHERE latest_before IS NULL OR called_at >= latest_before - INTERVAL 1 HOUR
GROUP BY 1, 2
