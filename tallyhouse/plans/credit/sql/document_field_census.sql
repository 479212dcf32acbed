SELECT source, array_to_string(keys, '.') AS path, kind, count(DISTINCT doc_id) AS doc_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM document_values
WHERE kind <> 'object'
GROUP BY ALL
