SELECT transaction_status AS raw_value, trim(transaction_status, ' ') AS trimmed_value,
    lower(regexp_replace(transaction_status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS folded_value, COUNT(*) AS n_rows
FROM transactions GROUP BY transaction_status
