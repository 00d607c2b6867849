-- Replies that are an object of objects of strings or nulls.
SELECT *
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM landed_files
    WHERE kind NOT IN ('statement', 'wide', 'workbook', 'retraction', 'score_documents')
)
WHERE json_type(doc) = 'OBJECT'
    AND list_has_all(['OBJECT'], json_type(doc, '$.*'))
    AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.*.*'))
