WITH commonest AS (
    SELECT symbol, decimals AS expected FROM token_transfers WHERE decimals IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY count(*) DESC, decimals) = 1
), symbols AS (
    SELECT symbol, expected, count(*) AS checked,
        count(*) FILTER ((decimals = expected) IS NOT TRUE) AS deviating,
        count(*) FILTER (decimals = expected AND isfinite(value) AND CASE decimals
            WHEN 6 THEN value BETWEEN 100 AND 1000
            WHEN 18 THEN value BETWEEN 0.01 AND 100
            ELSE value > 0 END) AS plausible
    FROM token_transfers LEFT JOIN commonest USING (symbol)
    WHERE symbol IS NOT NULL
    GROUP BY 1, 2
)
SELECT 'blocks_per_day' AS check_name, block_date::VARCHAR AS subject,
    NULL::INT AS expected_decimals, count(*) AS rows_checked,
    count(DISTINCT block_number) AS observed, observed BETWEEN 900 AND 1100 AS passed
FROM token_transfers GROUP BY block_date
UNION ALL SELECT 'symbol_decimals', symbol, expected, checked, deviating, deviating = 0 FROM symbols
UNION ALL SELECT 'symbol_values', symbol, expected, checked, plausible, plausible > 0 FROM symbols
