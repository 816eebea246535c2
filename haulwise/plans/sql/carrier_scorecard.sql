-- How completely and how fast each carrier reports its loads.
WITH carried AS (SELECT DISTINCT carrier_id, route_id FROM routes WHERE carrier_id IS NOT NULL),
tracked AS (SELECT DISTINCT route_id FROM tracking_updates
    WHERE is_deleted = false AND current_location_latitude IS NOT NULL AND current_location_longitude IS NOT NULL),
events AS (SELECT DISTINCT stop_event_id, route_stop_id, (epoch_us(updated_at_utc) - epoch_us(actual_event_at_utc)) / 6e7 AS delay,
      event_type IN ('Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In') AS arrival
    FROM stop_events
    WHERE actual_event_at_utc IS NOT NULL
      AND event_type IN ('Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In',
        'Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out')),
stops AS (SELECT DISTINCT carrier_id, route_stop_id FROM carried JOIN route_stops USING (route_id)),
delays AS (SELECT carrier_id, quantile_disc(delay, 0.5) AS median_delay_minutes
    FROM (SELECT DISTINCT carrier_id, stop_event_id, delay FROM stops JOIN events USING (route_stop_id)) GROUP BY carrier_id)
SELECT c.carrier_id, count(DISTINCT c.route_id) AS routes, count(DISTINCT t.route_id) AS tracked_routes,
    (SELECT count(*) FROM stops s WHERE s.carrier_id = c.carrier_id) AS stops,
    (SELECT count(DISTINCT route_stop_id) FROM stops s JOIN events e USING (route_stop_id) WHERE s.carrier_id = c.carrier_id AND e.arrival) AS arrivals,
    (SELECT count(DISTINCT route_stop_id) FROM stops s JOIN events e USING (route_stop_id) WHERE s.carrier_id = c.carrier_id AND NOT e.arrival) AS departures,
    any_value(d.median_delay_minutes) AS median_delay_minutes
FROM carried c LEFT JOIN tracked t USING (route_id) LEFT JOIN delays d ON d.carrier_id = c.carrier_id
GROUP BY c.carrier_id
