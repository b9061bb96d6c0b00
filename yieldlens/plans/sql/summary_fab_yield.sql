-- on: curated_rows
, daily AS (
    SELECT fab, family, event_date, count(*) AS total_tests,
           (20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS y100
    FROM curated
    WHERE event_date IS NOT NULL
    GROUP BY fab, chip_type, family, event_date
)
SELECT fab, family, CAST(sum(total_tests) AS BIGINT) AS total_tests,
       CAST((2 * sum(total_tests * y100) + sum(total_tests)) // (2 * sum(total_tests)) AS DOUBLE) / 100 AS weighted_yield_pct
FROM daily
GROUP BY fab, family
