-- Ping-order pairs of the window before the Ship ID requirement.
WITH latest AS (SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id)
SELECT tu.tracking_update_id, o.order_id, l.ship_id
FROM tracking_updates tu
JOIN routes r ON r.route_id = tu.route_id
JOIN freight_orders o ON o.load_number = r.load_number AND o.customer_code IN ('BLUPK', 'CRSTLN', 'HRBGT')
LEFT JOIN latest l ON l.order_id = o.order_id
WHERE tu.updated_at_utc > TIMESTAMP '2025-01-01 00:00:00' AND tu.updated_at_utc <= TIMESTAMP '2026-06-01 00:00:00'
  AND tu.is_deleted = false AND tu.current_location_latitude IS NOT NULL AND tu.current_location_longitude IS NOT NULL
