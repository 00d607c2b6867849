-- Every field of every readable reply.
SELECT file_id, kind, label AS row_label, read_date(label) AS label_date, cell.key AS field,
    cell.value AS text_value, read_number(cell.value) AS number_value
FROM (SELECT *, unnest(map_entries(f)) AS cell FROM reply_rows)
