-- Each order's most recently updated usable Ship ID value.
SELECT order_id, max_by(value, (updated_at_utc, value)) FILTER (WHERE updated_at_utc IS NOT NULL) AS ship_id
    FROM order_references
    WHERE reference_type = 'Ship ID' AND is_deleted = false AND value IS NOT NULL AND trim(value, ' ') <> ''
    GROUP BY order_id
