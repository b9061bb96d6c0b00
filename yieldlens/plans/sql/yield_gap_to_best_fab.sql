-- on: curated_rows
, q1 AS (
    SELECT fab, chip_type, count(*) AS total_tests,
           CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
    FROM curated
    GROUP BY fab, chip_type
),
best AS (
    SELECT *,
           first_value(fab) OVER (PARTITION BY chip_type ORDER BY yield_pct DESC, fab ASC NULLS LAST) AS best_fab,
           first_value(yield_pct) OVER (PARTITION BY chip_type ORDER BY yield_pct DESC, fab ASC NULLS LAST) AS best_yield_pct
    FROM q1
)
SELECT chip_type, fab, total_tests, yield_pct, best_fab, best_yield_pct,
       CAST(CAST(best_yield_pct AS DECIMAL(18,2)) - CAST(yield_pct AS DECIMAL(18,2)) AS DOUBLE) AS gap_pts
FROM best
