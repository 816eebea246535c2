-- The latest commit of every pipeline.
SELECT pipeline, max(commit_seq) AS commit_seq,
       arg_max_null(last_synced_at_utc, commit_seq) AS last_synced_at_utc,
       arg_max_null(last_run_status, commit_seq) AS last_run_status,
       arg_max_null(last_run_at_utc, commit_seq) AS last_run_at_utc
FROM sync_cursors GROUP BY pipeline
