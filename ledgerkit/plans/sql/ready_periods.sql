WITH timed AS (
    SELECT * FROM warehouse_tables
    JOIN (VALUES ('minute', 60), ('hour', 3600), ('day', 86400)) AS grains (frequent_type, seconds)
        USING (frequent_type)
), covers AS (
    SELECT table_name AS upstream, from_epoch_second AS since, to_epoch_second AS until FROM timed
    UNION ALL
    SELECT table_name, from_epoch_second, to_epoch_second FROM block_covers
), periods AS (
    SELECT table_name,
        seconds * unnest(range((max(since) + seconds - 1) // seconds, min(until) // seconds))
            AS start
    FROM timed JOIN upstreams USING (table_name) LEFT JOIN covers USING (upstream)
    WHERE regexp_matches(table_name, '^alpha[_.]')
    GROUP BY table_name, seconds
    HAVING count(since + until) = count(*)
)
SELECT table_name, to_timestamp(start) AS period_start, to_timestamp(start + seconds) AS period_end,
    frequent_type
FROM periods JOIN timed USING (table_name)
WHERE NOT coalesce(start >= from_epoch_second AND start < to_epoch_second, false)
