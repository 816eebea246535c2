-- Entries purged per export pipeline at the retention cutoff, and in total.
WITH cur AS (SELECT pipeline, natural_key,
           arg_max_null(status, (commit_seq, ledger_entry_id)) AS status,
           arg_max_null(response_code, (commit_seq, ledger_entry_id)) AS response_code,
           arg_max_null(response_body, (commit_seq, ledger_entry_id)) AS response_body,
           arg_max_null(sent_at_utc, (commit_seq, ledger_entry_id)) AS sent_at_utc,
           arg_max_null(failed_at_utc, (commit_seq, ledger_entry_id)) AS failed_at_utc,
           max(commit_seq) AS commit_seq
    FROM delivery_ledger GROUP BY pipeline, natural_key),
p(pipeline) AS (VALUES ('trace'), ('milestone')),
per AS (
    SELECT p.pipeline, count(cur.natural_key) AS deleted
    FROM p LEFT JOIN cur ON cur.pipeline = p.pipeline
         AND coalesce(cur.sent_at_utc, cur.failed_at_utc) < TIMESTAMP '2025-10-27 00:00:00'
    GROUP BY p.pipeline)
SELECT pipeline, deleted FROM per
UNION ALL SELECT 'total', sum(deleted) FROM per
