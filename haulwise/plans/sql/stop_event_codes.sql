-- EDI 214 codes, stop sequence and place of every distinct stop event.
WITH ev AS (SELECT DISTINCT ON (stop_event_id) * FROM stop_events ORDER BY stop_event_id)
SELECT ev.stop_event_id,
       CASE
         WHEN ev.event_type IN ('Driver Arrival', 'In-Gate Loaded', 'In-Gate Empty', 'Terminal Arrival', 'Bobtail In') THEN 'X3'
         WHEN ev.event_type IN ('Driver Departure', 'Out-Gate Loaded', 'Terminal Departure', 'Bobtail Out') THEN 'X1'
         WHEN ev.event_type IN ('Hook Loaded', 'Hook Empty') THEN 'AF'
         WHEN ev.event_type IN ('Drop Loaded', 'Drop Empty') THEN 'CP'
         WHEN ev.event_type = 'Drop Unloading Begin' THEN 'X6'
         ELSE 'A9'
       END AS event_code,
       coalesce(nullif(ev.late_arrival_reason_code, ''), 'NS') AS reason_code,
       CASE WHEN rs.sequence >= 1 THEN rs.sequence END AS stop_sequence,
       nullif(rs.locality, '') AS event_city,
       nullif(rs.administrative_area1_code, '') AS event_state
FROM ev LEFT JOIN route_stops rs ON rs.route_stop_id = ev.route_stop_id
