SELECT source, record_id, content, len(regexp_extract_all(content, '\r\n|\n|\r'))::INT AS n_breaks
FROM (
    SELECT 'post' AS source, post_id AS record_id, nullif(nullif(body, 'NA'), '') AS content FROM posts
    UNION ALL
    SELECT 'file', file_id, nullif(nullif(file_text, 'NA'), '') FROM import_files
)
