-- The cross-sections between successive week ends.
WITH periods AS (
    SELECT trade_date AS start_date, lead(trade_date) OVER (ORDER BY trade_date) AS end_date
    FROM week_ends
)
SELECT * FROM standardised_sections(periods)
