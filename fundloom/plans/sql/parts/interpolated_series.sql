-- The rows (id, grid_date, level) of the argument, with inner gaps filled by position.
SELECT * EXCLUDE (n, earlier, later),
    coalesce(level,
        earlier.level + (later.level - earlier.level) * (n - earlier.n) / (later.n - earlier.n)
    ) AS filled
FROM (
    SELECT *,
        max({n: n, level: level}) FILTER (level IS NOT NULL)
            OVER (PARTITION BY id ORDER BY n) AS earlier,
        min({n: n, level: level}) FILTER (level IS NOT NULL)
            OVER (PARTITION BY id ORDER BY n DESC) AS later
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY grid_date) AS n FROM argument)
)
