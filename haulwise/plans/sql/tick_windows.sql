-- The change window of each pipeline's next tick at the standard run time.
WITH p(pipeline) AS (VALUES ('trace'), ('milestone'), ('arrival_eta'), ('legacy_feed'), ('eta_v2')),
c AS (SELECT pipeline, arg_max_null(last_synced_at_utc, commit_seq) AS cur FROM sync_cursors GROUP BY pipeline),
k AS (SELECT TIMESTAMP '2026-04-25 03:00:00' AS run_started),
w AS (
    SELECT p.pipeline, k.run_started, c.cur - INTERVAL 5 MINUTE AS from_cursor,
           k.run_started - INTERVAL 72 HOUR AS floor_
    FROM p LEFT JOIN c ON c.pipeline = p.pipeline CROSS JOIN k)
SELECT pipeline, coalesce(greatest(from_cursor, floor_), floor_) AS cursor_start, run_started,
       coalesce(from_cursor < floor_, false) AS clamped,
       round(epoch_us(run_started - coalesce(greatest(from_cursor, floor_), floor_)) / 3600000000.0, 2) AS window_hours
FROM w
