-- Stop events that happened and changed in the window.
SELECT DISTINCT stop_event_id, route_stop_id, updated_at_utc, actual_event_at_utc
FROM stop_events
WHERE updated_at_utc > TIMESTAMP '2026-04-22 03:00:00' AND updated_at_utc <= TIMESTAMP '2026-04-25 03:00:00'
  AND actual_event_at_utc IS NOT NULL
