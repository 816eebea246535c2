-- Dead letters per pipeline and reply code, with the latest rejection time.
WITH cur AS (
    SELECT pipeline, natural_key,
           arg_max_null(status, (commit_seq, ledger_entry_id)) AS status,
           arg_max_null(response_code, (commit_seq, ledger_entry_id)) AS response_code,
           arg_max_null(failed_at_utc, (commit_seq, ledger_entry_id)) AS failed_at_utc
    FROM delivery_ledger GROUP BY pipeline, natural_key)
SELECT pipeline, response_code, count(*) AS entries, max(failed_at_utc) AS last_failed_at_utc
FROM cur WHERE status = 'failed_permanently' GROUP BY pipeline, response_code
