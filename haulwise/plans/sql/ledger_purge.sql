-- Current entries left after purging trace before the cutoff.
WITH cur AS (SELECT pipeline, natural_key,
           arg_max_null(status, (commit_seq, ledger_entry_id)) AS status,
           arg_max_null(response_code, (commit_seq, ledger_entry_id)) AS response_code,
           arg_max_null(response_body, (commit_seq, ledger_entry_id)) AS response_body,
           arg_max_null(sent_at_utc, (commit_seq, ledger_entry_id)) AS sent_at_utc,
           arg_max_null(failed_at_utc, (commit_seq, ledger_entry_id)) AS failed_at_utc,
           max(commit_seq) AS commit_seq
    FROM delivery_ledger GROUP BY pipeline, natural_key)
SELECT pipeline, natural_key, status, response_code, response_body, sent_at_utc, failed_at_utc
FROM cur
WHERE NOT coalesce(pipeline = 'trace' AND coalesce(sent_at_utc, failed_at_utc) < TIMESTAMP '2025-10-27 00:00:00', false)
