WITH files AS (
    SELECT file_id, regexp_extract_all(file_text, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS lines
    FROM import_files WHERE file_kind = 'plain_text'
)
SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no, rtrim(unnest(lines), chr(13) || chr(10)) AS line
FROM files
