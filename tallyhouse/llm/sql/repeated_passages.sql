WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
        unnest(list_transform(
            range(1, len(words) - 48), lambda i: array_to_string(words[i:i + 49], ' ')
        )) AS passage
    FROM split
),
judged AS (
    SELECT doc_id, place, word,
        passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS starts_repeat
    FROM words
),
marked AS (
    SELECT *,
        bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
