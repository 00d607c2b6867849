-- Every line of the CSV uploads with its cells.
SELECT *, [
    CASE WHEN cell LIKE '"%'
        THEN replace(regexp_replace(cell, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE cell END
    FOR cell IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
] AS cells
FROM (
    SELECT file_id, kind, subject, coalesce(write_mode, 'delete_insert') AS write_mode,
        unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM (
        SELECT *, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines
        FROM landed_files
        WHERE kind IN ('statement', 'wide')
    )
)
