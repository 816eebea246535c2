-- Live references whose type contains "ship" in any case.
SELECT order_reference_id, order_id, order_number, reference_type, value, edi_qualifier
FROM order_references WHERE is_deleted = false AND reference_type ILIKE '%ship%'
