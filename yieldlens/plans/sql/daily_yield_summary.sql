-- on: curated_rows
SELECT fab, chip_type, family,
       count(*) AS total_tests,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct,
       CASE WHEN count(*) FILTER (WHERE isnan(measurement)) > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN count(*) FILTER (WHERE measurement = CAST('Infinity' AS DOUBLE)) > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isfinite(measurement) THEN CAST(CAST(measurement AS DECIMAL(27,9)) * 1000000000 AS HUGEINT) END)
                       + count(*) FILTER (WHERE isfinite(measurement)) * 1000000)
                      // (2 * count(*) FILTER (WHERE isfinite(measurement)) * 1000000) AS DOUBLE) / 1000 END AS avg_measurement,
       event_date
FROM curated
GROUP BY fab, chip_type, family, event_date
