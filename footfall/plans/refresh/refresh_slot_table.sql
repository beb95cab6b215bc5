SELECT ap_tag, slot, merged_slots.total / 10 AS passenger_count, slots.total / 10 AS old_count,
    CASE
        WHEN slots.total IS NULL THEN 'inserted'
        WHEN slots.total <> merged_slots.total THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged_slots LEFT JOIN slots USING (ap_tag, slot)
