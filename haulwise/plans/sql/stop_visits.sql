-- Arrivals grouped by the departure that ends them: one visit per stop and departure.
WITH moves AS (SELECT DISTINCT route_stop_id, actual_event_at_utc AS at,
      event_type IN ('Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out') AS leaves
    FROM stop_events
    WHERE actual_event_at_utc IS NOT NULL AND event_type IN
      ('Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In',
       'Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out')),
ends AS (SELECT a.route_stop_id, a.at, min(d.at) AS departed
    FROM moves a LEFT JOIN moves d ON d.route_stop_id = a.route_stop_id AND d.leaves AND d.at >= a.at
    WHERE NOT a.leaves
    GROUP BY a.route_stop_id, a.at)
SELECT e.route_stop_id, min(e.at) AS arrived_at_utc, e.departed AS departed_at_utc,
       (epoch_us(e.departed) - epoch_us(min(e.at))) / 6e7 AS minutes,
       nullif(any_value(s.locality), '') AS event_city, nullif(any_value(s.administrative_area1_code), '') AS event_state
FROM ends e LEFT JOIN route_stops s ON s.route_stop_id = e.route_stop_id
GROUP BY e.route_stop_id, e.departed
