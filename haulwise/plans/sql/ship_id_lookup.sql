-- Orders, customers, routes and carriers for every live Ship ID value.
SELECT ref.value AS ship_id, o.order_id, o.order_number, o.customer_order_number, o.load_number,
       o.customer_name, o.customer_code, r.route_id, r.carrier_name, r.carrier_code, r.carrier_id
FROM order_references ref
JOIN freight_orders o ON o.order_id = ref.order_id
LEFT JOIN routes r ON r.load_number = o.load_number
WHERE ref.reference_type = 'Ship ID' AND ref.is_deleted = false AND ref.value IS NOT NULL
