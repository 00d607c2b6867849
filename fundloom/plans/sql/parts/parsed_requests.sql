-- Every allocation request as JSON, or null where it is not valid.
SELECT scheme_id, request_type, CASE WHEN json_valid(body) THEN body END::JSON AS doc
FROM (
    SELECT scheme_id, 'fund' AS request_type, fund_request AS body FROM schemes
    UNION ALL
    SELECT scheme_id, 'strategy', strategy_request FROM schemes
)
WHERE body IS NOT NULL
