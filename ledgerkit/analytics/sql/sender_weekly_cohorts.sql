WITH sent AS (
    SELECT from_address, date_trunc('week', block_date)::DATE AS week,
        min(week) OVER (PARTITION BY from_address) AS cohort_week
    FROM distinct_transactions
), cohorts AS (
    SELECT cohort_week, count(DISTINCT from_address) AS cohort_size FROM sent GROUP BY ALL
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_offset, cohort_size,
    count(DISTINCT from_address) AS active_senders, count(*) AS tx_count,
    active_senders / cohort_size AS retention
FROM sent JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
