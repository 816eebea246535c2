-- Ship ID values that more than one order carries as its latest usable value.
WITH latest AS (
    SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id)
SELECT ship_id, count(*) AS orders, min(order_id) AS first_order_id, max(order_id) AS last_order_id
FROM latest WHERE ship_id IS NOT NULL GROUP BY ship_id HAVING count(*) > 1
