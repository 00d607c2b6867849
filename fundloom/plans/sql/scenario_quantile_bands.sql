-- Exact quantiles across each fund's rotations.
SELECT fund_id, step, q[1] AS q05, q[2] AS q15, q[3] AS q25, q[4] AS q50, q[5] AS q75, q[6] AS q85,
    q[7] AS q95
FROM (
    SELECT fund_id, step, quantile_cont(level, [0.05, 0.15, 0.25, 0.5, 0.75, 0.85, 0.95]) AS q
    FROM rotated_paths
    GROUP BY ALL
)
