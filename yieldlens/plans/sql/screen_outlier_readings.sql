-- on: curated_rows
, r AS (
    SELECT *, count(*) OVER g AS n, row_number() OVER (g ORDER BY measurement) AS place
    FROM curated
    WHERE passed AND test_type IS NOT NULL AND isfinite(measurement)
    WINDOW g AS (PARTITION BY fab, chip_type, test_type)
),
q AS (
    SELECT *, max(measurement) FILTER (WHERE place = (n + 3) // 4) OVER g AS q1,
           max(measurement) FILTER (WHERE place = (n + 1) // 2) OVER g AS q2,
           max(measurement) FILTER (WHERE place = (3 * n + 3) // 4) OVER g AS q3
    FROM r
    WHERE n >= 30
    WINDOW g AS (PARTITION BY fab, chip_type, test_type)
),
l AS (
    SELECT *, q2 - CAST(6 AS DOUBLE) * (q3 - q1) / CAST('1.35' AS DOUBLE) AS low_limit,
           q2 + CAST(6 AS DOUBLE) * (q3 - q1) / CAST('1.35' AS DOUBLE) AS high_limit
    FROM q
)
SELECT event_id, chip_id, chip_type, fab, test_type, event_ts, measurement, low_limit, high_limit
FROM l
WHERE measurement < low_limit OR measurement > high_limit
