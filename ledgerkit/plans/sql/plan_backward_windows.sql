WITH steps AS (
    SELECT *, unnest(range(120)) AS n FROM offered_ranges WHERE NOT is_apart
), windows AS (
    SELECT table_name, 1 AS side, n, to_block + 1 + 300 * n AS window_from,
        least(window_from + 299, available_to) AS window_to
    FROM steps WHERE window_from <= available_to
    UNION ALL BY NAME
    SELECT table_name, 2 AS side, n, coalesce(from_block - 1, available_to) - 300 * n AS window_to,
        greatest(window_to - 299, available_from) AS window_from
    FROM steps WHERE window_to >= available_from
)
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY side, n) AS window_no,
    (window_no + 23) // 24 AS iteration, window_from, window_to
FROM windows
QUALIFY window_no <= 120
