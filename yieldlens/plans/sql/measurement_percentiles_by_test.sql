-- on: curated_rows
, r AS (
    SELECT test_type, fab, measurement + 0.0 AS m,
           row_number() OVER (PARTITION BY test_type, fab ORDER BY measurement) AS k,
           count(*) OVER (PARTITION BY test_type, fab) AS n
    FROM curated
    WHERE NOT isnan(measurement)
)
SELECT test_type, fab, max(n) AS readings,
       min(m) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(m) FILTER (WHERE k >= ceil(0.95 * n)) AS p95
FROM r
GROUP BY test_type, fab
