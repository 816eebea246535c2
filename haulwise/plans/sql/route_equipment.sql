-- Per route, the greatest trailer list and tractor over all its stop events.
SELECT route_id, max(trailer_numbers) AS trailer_numbers, max(tractor_number) AS tractor_number,
       split_part(max(trailer_numbers), ',', 1) AS first_trailer
FROM stop_events GROUP BY route_id
