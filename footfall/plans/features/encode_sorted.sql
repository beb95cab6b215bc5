SELECT column_name, text_value, row_number() OVER (PARTITION BY column_name ORDER BY text_value) - 1 AS code
FROM (
    SELECT 'ap_tag' AS column_name, ap_tag AS text_value FROM training_slots
    UNION SELECT 'slot', slot FROM training_slots
    UNION SELECT 'slot', slot FROM held_out_hours
)
