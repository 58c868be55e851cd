SELECT table_name, available_from, available_to,
    CASE
        WHEN available_from IS NULL OR is_apart THEN 0
        WHEN from_block IS NULL THEN available_to - available_from + 1
        ELSE greatest(from_block - available_from, 0) + greatest(available_to - to_block, 0)
    END AS pending_blocks,
    CASE
        WHEN available_from IS NULL THEN 'blocked'
        WHEN is_apart THEN 'gap'
        WHEN pending_blocks = 0 THEN 'current'
        ELSE 'pending'
    END AS status
FROM offered_ranges
