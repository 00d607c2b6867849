-- The registered firms by review pool.
SELECT manager_id, min(manager) AS manager, max(review_status) AS review_status,
    count(*) OVER (PARTITION BY max(review_status)) AS pool_size, count(*) AS fund_count,
    count(*) FILTER (in_house) AS in_house_funds
FROM funds
WHERE manager_id IS NOT NULL
GROUP BY manager_id
HAVING count(review_status) > 0
