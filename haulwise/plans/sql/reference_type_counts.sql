-- Live references per exact type, most frequent first.
SELECT reference_type, count(*) AS n FROM order_references WHERE is_deleted = false
GROUP BY reference_type ORDER BY n DESC
