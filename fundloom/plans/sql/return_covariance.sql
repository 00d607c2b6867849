-- The covariance of every two funds of a valid request.
WITH requested AS (
    SELECT scheme_id AS id, unnest(doc ->> '$.funds[*].fund') AS fund_id
    FROM parsed_requests
    JOIN allocation_request_validation USING (scheme_id, request_type)
    WHERE request_type = 'fund' AND verdict = 'ok'
), histories AS (
    SELECT * FROM requested LEFT JOIN weekly_points USING (fund_id)
), gains AS (
    SELECT * REPLACE (coalesce(r, 0) AS r) FROM common_weeks(histories)
)
SELECT id AS scheme_id, a.fund_id AS fund_a, b.fund_id AS fund_b, count(*) AS weeks,
    avg(a.r) AS mean_a, covar_samp(a.r, b.r) AS covariance
FROM gains a
JOIN gains b USING (id, week_date)
GROUP BY ALL
HAVING count(*) >= 2
