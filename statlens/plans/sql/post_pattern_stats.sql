SELECT post_id, regexp_matches(body, '\p{Nd}') AS has_digit,
       if(has_digit, length(regexp_extract(body, '^\P{Nd}*')) + 1, NULL)::INT AS first_digit_pos,
       len(regexp_extract_all(body, '[\p{L}\p{Nd}_]+'))::INT AS n_words,
       len(regexp_extract_all(body, 'ist'))::INT AS n_ist,
       regexp_replace(body, '[^\p{L}\p{Nd}_\t-\r\x{85}\p{Z}]', '', 'g') AS no_punctuation,
       regexp_replace(body, '\P{L}', '', 'g') AS letters_only, regexp_replace(body, '\p{Nd}+', '#', 'g') AS masked
FROM posts
