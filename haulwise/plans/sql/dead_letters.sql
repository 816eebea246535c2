-- Current entries rejected permanently.
WITH cur AS (SELECT pipeline, natural_key,
           arg_max_null(status, (commit_seq, ledger_entry_id)) AS status,
           arg_max_null(response_code, (commit_seq, ledger_entry_id)) AS response_code,
           arg_max_null(response_body, (commit_seq, ledger_entry_id)) AS response_body,
           arg_max_null(sent_at_utc, (commit_seq, ledger_entry_id)) AS sent_at_utc,
           arg_max_null(failed_at_utc, (commit_seq, ledger_entry_id)) AS failed_at_utc,
           max(commit_seq) AS commit_seq
    FROM delivery_ledger GROUP BY pipeline, natural_key)
SELECT pipeline, natural_key, response_code, response_body, failed_at_utc, commit_seq
FROM cur WHERE status = 'failed_permanently'
