WITH split AS (
    SELECT line_no, [
        trim(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
        FOR field IN regexp_extract_all(line_text || ',', ' *("(?:[^"]|"")*"|[^,]*?) *,', 1)
    ] AS field
    FROM etf_csv_lines
)
SELECT lower(field[2]) AS address, nullif(field[1], '') AS issuer, field[3] AS etf_ticker,
    lower(field[4]) = 'true' AS track_inflow, lower(field[5]) = 'true' AS track_outflow,
    lower(field[6]) = 'true' AS inverse_values, line_no
FROM split
WHERE len(field) = 6 AND @is_address(field[2]) AND field[3] != ''
    AND list_has_all(['true', 'false'], [lower(flag) FOR flag IN field[4:]])
QUALIFY line_no = max(line_no) OVER (PARTITION BY lower(field[2]))
