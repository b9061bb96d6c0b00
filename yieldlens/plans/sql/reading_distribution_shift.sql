-- on: curated_rows
, readings AS (
    SELECT fab, test_type, event_date, measurement + 0 AS x FROM curated WHERE event_date IS NOT NULL AND isfinite(measurement)
),
days AS (
    SELECT *, CAST(sum(readings) OVER (PARTITION BY fab, test_type) AS BIGINT) - readings AS other_readings
    FROM (SELECT fab, test_type, event_date, count(*) AS readings FROM readings GROUP BY ALL)
),
points AS (
    SELECT d.*, r.x, CAST(sum((r.event_date = d.event_date)::INT) OVER w AS BIGINT) AS own, count(*) OVER w AS upto
    FROM days d JOIN readings r ON r.fab = d.fab AND r.test_type IS NOT DISTINCT FROM d.test_type
    WHERE other_readings > 0
    WINDOW w AS (PARTITION BY d.fab, d.test_type, d.event_date ORDER BY r.x)
),
distances AS (
    SELECT fab, test_type, event_date, readings, other_readings,
           max(abs(CAST(own AS DOUBLE) / readings - CAST(upto - own AS DOUBLE) / other_readings)) AS distance
    FROM points GROUP BY ALL
)
SELECT *, 1.95 * sqrt(CAST(readings + other_readings AS DOUBLE) / (readings * other_readings)) AS critical,
       distance > 1.95 * sqrt(CAST(readings + other_readings AS DOUBLE) / (readings * other_readings)) AS shifted
FROM distances
