-- The verdict on every request, by counting the values of the right type at each path.
WITH parts AS (
    SELECT *, ['DOUBLE', 'BIGINT', 'UBIGINT'] AS numbers,
        json_array_length(doc, '$.funds') AS n_funds,
        json_array_length(doc, '$.strategies') AS n_outer,
        len(json_type(doc, '$.funds[*].strategies[*]')) AS n_mix,
        list_distinct(doc ->> '$.funds[*].fund') AS fund_ids,
        list_distinct(if(request_type = 'fund',
            doc ->> '$.funds[*].strategies[*].strategy', doc ->> '$.strategies[*]')) AS named
    FROM parsed_requests
), typed AS (
    SELECT *, if(request_type = 'fund',
            json_type(doc, '$.funds[*].fund') || json_type(doc, '$.funds[*].strategies[*].strategy')
                || json_type(doc, '$.strategies[*].strategy')
                || json_type(doc, '$.strategies[*].operator'),
            json_type(doc, '$.strategies[*]')) AS text_types,
        json_type(doc, '$.funds[*].strategies[*].percent')
            || json_type(doc, '$.strategies[*].percent') AS number_types,
        json_type(doc, '$.funds[*].strategies') AS mix_types
    FROM parts
), checked AS (
    SELECT *, coalesce(
        json_type(doc, '$.expectations.volatility') IN numbers
        AND json_type(doc, '$.expectations.cvar') IN numbers
        AND json_type(doc, '$.strategies') = 'ARRAY' AND list_has_all(['VARCHAR'], text_types)
        AND (request_type = 'strategy' OR (
            json_type(doc, '$.funds') = 'ARRAY' AND len(text_types) = n_funds + n_mix + 2 * n_outer
            AND list_has_all(numbers, number_types) AND len(number_types) = n_mix + n_outer
            AND list_has_all(['ARRAY'], mix_types) AND len(mix_types) = n_funds)),
            false) AS readable
    FROM typed
)
SELECT scheme_id, request_type, CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN (doc ->> '$.expectations.volatility')::DOUBLE = 0
            AND (doc ->> '$.expectations.cvar')::DOUBLE = 0 THEN 'no_risk_target'
        WHEN n_outer = 0 THEN 'empty'
        WHEN request_type = 'strategy' THEN 'ok'
        WHEN n_funds = 0 THEN 'empty'
        WHEN len(fund_ids) < n_funds THEN 'repeated_fund'
        WHEN list_sort(doc ->> '$.strategies[*].strategy') != list_sort(named)
            THEN 'constraint_mismatch'
        WHEN NOT list_has_all(['largerorequal', 'smallerorequal'],
            doc ->> '$.strategies[*].operator')
            THEN 'bad_operator'
        ELSE 'ok' END AS verdict,
    if(readable, if(request_type = 'fund', len(fund_ids), 0), NULL)::INTEGER AS fund_count,
    if(readable, len(named), NULL)::INTEGER AS strategy_count
FROM checked
