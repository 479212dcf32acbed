WITH account_values AS (
    SELECT * FROM document_values WHERE source = 'accounts'
),
promoted AS (
    SELECT doc_id, keys, kind, value FROM account_values WHERE keys[1] <> 'account'
    UNION ALL
    SELECT doc_id, ['account'] || keys[3:], kind, value
    FROM account_values
    WHERE keys[:2] = ['account', 'user']
    UNION ALL
    SELECT doc_id, keys, 'null', NULL
    FROM account_values
    ANTI JOIN (SELECT doc_id FROM account_values WHERE keys = ['account', 'user']) USING (doc_id)
    WHERE keys = ['account']
)
SELECT doc_id, array_to_string(keys, '.') AS path, kind,
    if(kind = 'array', NULL, promoted.value ->> '$') AS value,
    if(kind = 'array', json_array_length(promoted.value), NULL)::INT AS array_length
FROM promoted
WHERE kind <> 'object'
