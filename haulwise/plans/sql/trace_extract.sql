-- Trace export rows of the window with Ship ID, stop, drivers and route equipment.
WITH latest AS (SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id),
equipment AS (
    SELECT route_id, split_part(max(trailer_numbers), ',', 1) AS first_trailer, max(tractor_number) AS tractor_number
    FROM stop_events GROUP BY route_id)
SELECT tu.tracking_update_id, o.order_id, l.ship_id, tu.current_location_city, tu.current_location_state,
       tu.source_created_at_utc, tu.source_created_at_timezone, tu.current_location_latitude,
       tu.current_location_longitude, rs.sequence, tu.trailer_number AS tracking_updates_trailer_number,
       eq.first_trailer AS stop_events_trailer_numbers_first,
       da.tractor_identifier AS driver_assignments_tractor_identifier,
       eq.tractor_number AS stop_events_tractor_number, da.driver1_name AS driver_assignments_driver1_name,
       tu.updated_at_utc
FROM tracking_updates tu
JOIN routes r ON r.route_id = tu.route_id
JOIN freight_orders o ON o.load_number = r.load_number AND o.customer_code IN ('BLUPK', 'CRSTLN', 'HRBGT')
JOIN latest l ON l.order_id = o.order_id
LEFT JOIN route_stops rs ON rs.route_stop_id = tu.stop_id
LEFT JOIN driver_assignments da ON da.route_id = tu.route_id AND da.is_deleted = false
LEFT JOIN equipment eq ON eq.route_id = tu.route_id
WHERE tu.updated_at_utc > TIMESTAMP '2025-01-01 00:00:00' AND tu.updated_at_utc <= TIMESTAMP '2026-06-01 00:00:00'
  AND tu.is_deleted = false AND tu.current_location_latitude IS NOT NULL AND tu.current_location_longitude IS NOT NULL
