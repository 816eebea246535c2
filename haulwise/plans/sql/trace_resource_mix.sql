-- Trace rows per reported resource type.
WITH r AS (WITH x AS (WITH latest AS (SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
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
),
w AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c),
s AS (
    SELECT x.tracking_update_id, x.order_id,
           trim(tracking_updates_trailer_number, w.c) AS t1, trim(stop_events_trailer_numbers_first, w.c) AS t2,
           trim(driver_assignments_tractor_identifier, w.c) AS k1, trim(stop_events_tractor_number, w.c) AS k2,
           trim(driver_assignments_driver1_name, w.c) AS d
    FROM x CROSS JOIN w),
u AS (
    SELECT tracking_update_id, order_id,
           CASE WHEN t1 <> '' AND upper(t1) <> 'UNKNOWN' THEN t1 WHEN t2 <> '' AND upper(t2) <> 'UNKNOWN' THEN t2 END AS trailer,
           CASE WHEN k1 <> '' AND upper(k1) <> 'UNKNOWN' THEN k1 WHEN k2 <> '' AND upper(k2) <> 'UNKNOWN' THEN k2 END AS truck,
           CASE WHEN d <> '' THEN d END AS driver
    FROM s)
SELECT tracking_update_id, order_id, coalesce(trailer, truck, driver) AS resource_id,
       CASE WHEN trailer IS NOT NULL THEN 'Trailer' WHEN truck IS NOT NULL THEN 'Truck'
            WHEN driver IS NOT NULL THEN 'Driver' END AS resource_type
FROM u
)
SELECT resource_type, count(*) AS rows FROM r GROUP BY resource_type
