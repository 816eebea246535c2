-- Live pings with both coordinates changed in the window.
SELECT DISTINCT tracking_update_id, route_id, updated_at_utc, source_created_at_utc
FROM tracking_updates
WHERE updated_at_utc > TIMESTAMP '2026-04-22 03:00:00' AND updated_at_utc <= TIMESTAMP '2026-04-25 03:00:00'
  AND is_deleted = false AND current_location_latitude IS NOT NULL AND current_location_longitude IS NOT NULL
