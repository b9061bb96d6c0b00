-- on: curated_rows
, rows AS (SELECT * FROM curated WHERE chip_id = 'Q410-000000001' AND event_date IS NOT NULL),
daily AS (
    SELECT fab, test_type, event_date, count(*) AS tests, CASE WHEN count(*) FILTER (WHERE isnan(measurement)) > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN count(*) FILTER (WHERE measurement = CAST('Infinity' AS DOUBLE)) > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isfinite(measurement) THEN CAST(CAST(measurement AS DECIMAL(27,9)) * 1000000000 AS HUGEINT) END)
                       + count(*) FILTER (WHERE isfinite(measurement)) * 1000000)
                      // (2 * count(*) FILTER (WHERE isfinite(measurement)) * 1000000) AS DOUBLE) / 1000 END AS avg_measurement
    FROM rows GROUP BY fab, test_type, event_date
),
overall AS (
    SELECT fab, test_type, CASE WHEN count(*) FILTER (WHERE isnan(measurement)) > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN count(*) FILTER (WHERE measurement = CAST('Infinity' AS DOUBLE)) > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isfinite(measurement) THEN CAST(CAST(measurement AS DECIMAL(27,9)) * 1000000000 AS HUGEINT) END)
                       + count(*) FILTER (WHERE isfinite(measurement)) * 1000000)
                      // (2 * count(*) FILTER (WHERE isfinite(measurement)) * 1000000) AS DOUBLE) / 1000 END AS o FROM rows GROUP BY fab, test_type
)
SELECT d.fab, d.test_type, d.event_date, d.tests, d.avg_measurement,
       CASE WHEN isfinite(d.avg_measurement) AND isfinite(o.o)
            THEN CAST(CAST(d.avg_measurement AS DECIMAL(18,3)) - CAST(o.o AS DECIMAL(18,3)) AS DOUBLE)
            ELSE d.avg_measurement - o.o END AS delta_vs_overall
FROM daily d
LEFT JOIN overall o ON d.fab IS NOT DISTINCT FROM o.fab AND d.test_type IS NOT DISTINCT FROM o.test_type
