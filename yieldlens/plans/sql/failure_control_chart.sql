-- on: curated_rows
, d AS (
    SELECT fab, test_type, event_date, count(*) AS tests, count(*) FILTER (WHERE NOT passed) AS failures
    FROM curated
    WHERE event_date IS NOT NULL
    GROUP BY ALL
),
p AS (
    SELECT *, CAST(sum(failures) OVER line AS BIGINT) AS f, CAST(sum(tests) OVER line AS BIGINT) AS n,
           CAST(f AS DOUBLE) / CAST(n AS DOUBLE) AS p
    FROM d
    WINDOW line AS (PARTITION BY fab, test_type)
),
c AS (
    SELECT fab, test_type, event_date, tests, failures,
           CAST((20000 * failures + tests) // (2 * tests) AS DOUBLE) / 100 AS fail_pct,
           CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 100 AS center_pct,
           round(greatest((p - CAST(3 AS DOUBLE) * sqrt(p * (CAST(1 AS DOUBLE) - p) / tests)) * 100, 0), 2) AS lower_pct,
           round(least((p + CAST(3 AS DOUBLE) * sqrt(p * (CAST(1 AS DOUBLE) - p) / tests)) * 100, 100), 2) AS upper_pct
    FROM p
)
SELECT *, CASE WHEN fail_pct > upper_pct THEN 'above' WHEN fail_pct < lower_pct THEN 'below' ELSE 'in' END AS signal
FROM c
