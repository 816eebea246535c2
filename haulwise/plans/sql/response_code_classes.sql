-- Every recorded reply code with how delivery treats it.
SELECT response_code,
       CASE WHEN response_code BETWEEN 200 AND 299 THEN 'sent'
            WHEN response_code BETWEEN 300 AND 399 OR response_code IN (408, 425, 429)
                 OR response_code BETWEEN 500 AND 599 THEN 'failed_transient'
            ELSE 'failed_permanently' END AS outcome,
       count(*) AS entries
FROM delivery_ledger WHERE response_code IS NOT NULL GROUP BY response_code
