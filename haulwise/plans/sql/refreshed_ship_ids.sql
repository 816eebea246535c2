-- Orders whose latest Ship ID differs between 2026-04-10 and 2026-04-18.
WITH usable AS (SELECT order_id, value, updated_at_utc FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''),
before AS (SELECT order_id, max_by(value, (updated_at_utc, value)) AS ship_id
    FROM usable WHERE updated_at_utc <= TIMESTAMP '2026-04-10 00:00:00' GROUP BY order_id),
after AS (SELECT order_id, max_by(value, (updated_at_utc, value)) AS ship_id
    FROM usable WHERE updated_at_utc <= TIMESTAMP '2026-04-18 00:00:00' GROUP BY order_id)
SELECT order_id, b.ship_id AS previous_ship_id, a.ship_id
FROM before b FULL JOIN after a USING (order_id)
WHERE b.ship_id IS DISTINCT FROM a.ship_id
