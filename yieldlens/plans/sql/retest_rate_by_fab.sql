-- on: curated_rows
, per_unit AS (
    SELECT fab, test_type, chip_id, count(*) AS n FROM curated GROUP BY fab, test_type, chip_id
)
SELECT fab, test_type,
       count(*) AS units,
       count(*) FILTER (WHERE n >= 2) AS retested_units,
       CAST(sum(n) AS BIGINT) AS tests,
       CAST(sum(n) AS BIGINT) - count(*) AS extra_tests,
       CAST((20000 * count(*) FILTER (WHERE n >= 2) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS retest_pct
FROM per_unit
GROUP BY fab, test_type
