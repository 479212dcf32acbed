SELECT account_id, doc_id, epoch_ms(updated) AS updated_at, employment_status, bank_name
FROM accounts
WHERE account_id IS NOT NULL AND updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated DESC, doc_id) = 1
    AND deleted IS NULL
