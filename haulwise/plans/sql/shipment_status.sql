-- Last position and last milestone per Ship ID at 2026-04-25 03:00:00.
WITH latest AS (SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id),
shipments AS (SELECT l.ship_id, r.route_id
    FROM latest l
    JOIN freight_orders o ON o.order_id = l.order_id AND o.customer_code IN ('BLUPK', 'CRSTLN', 'HRBGT')
    JOIN routes r ON r.load_number = o.load_number
    WHERE l.ship_id IS NOT NULL),
pings AS (SELECT ship_id, tu.*, row_number() OVER (PARTITION BY ship_id ORDER BY source_created_at_utc DESC, tracking_update_id DESC) AS n
    FROM shipments JOIN tracking_updates tu USING (route_id)
    WHERE updated_at_utc > TIMESTAMP '2025-01-01 00:00:00' AND updated_at_utc <= TIMESTAMP '2026-06-01 00:00:00'
      AND is_deleted = false AND current_location_latitude IS NOT NULL AND current_location_longitude IS NOT NULL
      AND source_created_at_utc <= TIMESTAMP '2026-04-25 03:00:00'),
events AS (SELECT ship_id, se.*, rs.sequence, rs.locality, rs.administrative_area1_code AS state,
      row_number() OVER (PARTITION BY ship_id ORDER BY actual_event_at_utc DESC, stop_event_id DESC) AS n
    FROM shipments s JOIN route_stops rs ON rs.route_id = s.route_id JOIN stop_events se ON se.route_stop_id = rs.route_stop_id
    WHERE se.updated_at_utc > TIMESTAMP '2025-01-01 00:00:00' AND se.updated_at_utc <= TIMESTAMP '2026-06-01 00:00:00'
      AND actual_event_at_utc <= TIMESTAMP '2026-04-25 03:00:00')
SELECT coalesce(p.ship_id, e.ship_id) AS ship_id,
       p.source_created_at_utc AS position_at_utc, p.current_location_latitude AS latitude, p.current_location_longitude AS longitude,
       e.actual_event_at_utc AS milestone_at_utc,
       CASE
         WHEN e.stop_event_id IS NULL THEN NULL
         WHEN e.event_type IN ('Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In') THEN 'X3'
         WHEN e.event_type IN ('Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out') THEN 'X1'
         WHEN e.event_type IN ('Hook Loaded', 'Hook Empty') THEN 'AF'
         WHEN e.event_type IN ('Drop Loaded', 'Drop Empty') THEN 'CP'
         WHEN e.event_type = 'Drop Unloading Begin' THEN 'X6'
         ELSE 'A9'
       END AS event_code,
       CASE WHEN e.sequence >= 1 THEN e.sequence END AS stop_sequence,
       nullif(e.locality, '') AS event_city, nullif(e.state, '') AS event_state,
       (epoch_us(TIMESTAMP '2026-04-25 03:00:00') - greatest(coalesce(epoch_us(p.source_created_at_utc), epoch_us(e.actual_event_at_utc)),
         coalesce(epoch_us(e.actual_event_at_utc), epoch_us(p.source_created_at_utc)))) / 3.6e9 AS silent_hours
FROM (SELECT * FROM pings WHERE n = 1) p FULL JOIN (SELECT * FROM events WHERE n = 1) e ON e.ship_id = p.ship_id
