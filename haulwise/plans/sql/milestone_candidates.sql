-- Stop-event-order pairs of the window before the Ship ID requirement.
WITH latest AS (SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id)
SELECT se.stop_event_id, o.order_id, l.ship_id
FROM stop_events se
JOIN route_stops rs ON rs.route_stop_id = se.route_stop_id
JOIN routes r ON r.route_id = rs.route_id
JOIN freight_orders o ON o.load_number = r.load_number AND o.customer_code IN ('BLUPK', 'CRSTLN', 'HRBGT')
LEFT JOIN latest l ON l.order_id = o.order_id
WHERE se.updated_at_utc > TIMESTAMP '2025-01-01 00:00:00' AND se.updated_at_utc <= TIMESTAMP '2026-06-01 00:00:00'
  AND se.actual_event_at_utc IS NOT NULL
