-- on: curated_rows
, g AS (
    SELECT fab, chip_type, count(*) AS total_tests, count(*) FILTER (WHERE passed) AS passes,
           CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
    FROM curated
    GROUP BY fab, chip_type
),
w AS (
    SELECT *, CAST(total_tests AS DOUBLE) AS n, CAST(passes AS DOUBLE) / CAST(total_tests AS DOUBLE) AS p,
           CAST('3.8414588206941254' AS DOUBLE) AS z2, CAST('1.959963984540054' AS DOUBLE) AS z
    FROM g
)
SELECT fab, chip_type, total_tests, passes, yield_pct,
       round(((p + z2 / (n * 2)) / (CAST(1.0 AS DOUBLE) + z2 / n)
              - z * sqrt(p * (CAST(1.0 AS DOUBLE) - p) / n + z2 / (n * n * 4)) / (CAST(1.0 AS DOUBLE) + z2 / n)) * 100, 2)
           AS yield_low_pct,
       round(((p + z2 / (n * 2)) / (CAST(1.0 AS DOUBLE) + z2 / n)
              + z * sqrt(p * (CAST(1.0 AS DOUBLE) - p) / n + z2 / (n * n * 4)) / (CAST(1.0 AS DOUBLE) + z2 / n)) * 100, 2)
           AS yield_high_pct
FROM w
