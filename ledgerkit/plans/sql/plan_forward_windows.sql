SELECT table_name, n + 1 AS window_no, n // 24 + 1 AS iteration, start + 300 * n AS window_from,
    least(window_from + 299, available_to) AS window_to
FROM (SELECT *, coalesce(to_block + 1, available_from) AS start, unnest(range(120)) AS n
    FROM offered_ranges)
WHERE start >= available_from AND window_from <= available_to
