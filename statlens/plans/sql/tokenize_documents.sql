WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\t-\r\x{85}\p{Z}]', ' ', 'g') AS t FROM documents
)
SELECT doc_id, regexp_extract_all(t, '[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_ ]+') AS tokens, len(tokens)::INT AS n_tokens,
       len(regexp_extract_all(t, '[\p{L}\p{Nd}_]+'))::INT AS n_words,
       len([s FOR s IN regexp_split_to_array(t, '[.!?] ') IF regexp_matches(s, '[\p{L}\p{Nd}_]')])::INT AS n_sentences
FROM texts
