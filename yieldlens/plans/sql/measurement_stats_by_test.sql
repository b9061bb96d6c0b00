-- on: curated_rows
SELECT test_type,
       count(*) AS readings,
       min(measurement) + 0.0 AS min_measurement,
       max(measurement) + 0.0 AS max_measurement,
       CASE WHEN count(*) FILTER (WHERE isnan(measurement)) > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN count(*) FILTER (WHERE measurement = CAST('Infinity' AS DOUBLE)) > 0 THEN CAST('Infinity' AS DOUBLE)
            ELSE CAST((2 * sum(CASE WHEN isfinite(measurement) THEN CAST(CAST(measurement AS DECIMAL(27,9)) * 1000000000 AS HUGEINT) END)
                       + count(*) FILTER (WHERE isfinite(measurement)) * 1000000)
                      // (2 * count(*) FILTER (WHERE isfinite(measurement)) * 1000000) AS DOUBLE) / 1000 END AS avg_measurement,
       CASE WHEN count(*) FILTER (WHERE isnan(measurement) OR isinf(measurement)) > 0 THEN CAST('NaN' AS DOUBLE)
            ELSE round(stddev_samp(measurement), 3) END AS stddev_measurement
FROM curated
GROUP BY test_type
