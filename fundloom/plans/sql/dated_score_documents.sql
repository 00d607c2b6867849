-- The last well-formed score document of each stock and local date.
WITH lines AS (
    SELECT file_id, unnest(split(body, chr(10))) AS line,
        generate_subscripts(split(body, chr(10)), 1) AS line_no
    FROM landed_files
    WHERE kind = 'score_documents'
), documents AS (
    SELECT *, try(epoch_ms((doc ->> 'DATETIME')::BIGINT) + INTERVAL 8 HOUR) AS moment,
        [if(json_type(x) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), x, NULL)::DOUBLE
            FOR x IN json_extract(doc, ['MOMENTUM', 'REVERSAL', 'SIZE'])] AS scores
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS doc FROM lines)
    WHERE json_type(doc, 'CODE') = 'VARCHAR' AND json_type(doc, 'DATETIME') IN ('BIGINT', 'UBIGINT')
)
SELECT doc ->> 'CODE' AS sec_id, moment::DATE AS trade_date,
    strftime(moment, '%Y-%m-%d %H:%M:%S') AS local_time,
    if(json_type(doc, 'INDUSTRY') = 'VARCHAR', doc ->> 'INDUSTRY', NULL) AS industry,
    scores[1] AS momentum, scores[2] AS reversal, scores[3] AS size
FROM documents
WHERE trade_date >= DATE '2024-12-23'
QUALIFY row_number() OVER (PARTITION BY sec_id, trade_date ORDER BY file_id DESC, line_no DESC) = 1
