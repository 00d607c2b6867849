-- One row per reply row, with its fields in the map f under lower-case names.
SELECT file_id, kind, subject, business_date, entry.key AS label,
    map([lower(name) FOR name IN map_keys(entry.value)], map_values(entry.value)) AS f
FROM (
    SELECT *, unnest(map_entries(doc::MAP(VARCHAR, MAP(VARCHAR, VARCHAR)))) AS entry
    FROM readable_replies
)
