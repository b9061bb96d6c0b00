-- on: curated_rows
, rows_ AS (
    SELECT fab, chip_type, test_type, operator_id, event_date, CAST(date_part('hour', event_ts AT TIME ZONE 'UTC') AS INTEGER) AS test_hour, passed
    FROM curated WHERE passed IS NOT NULL
),
found AS (
    SELECT fab, chip_type, test_type, operator_id, event_date, test_hour, count(*) AS tests, count(*) FILTER (WHERE NOT passed) AS failures
    FROM rows_
    GROUP BY GROUPING SETS (
        (fab, chip_type), (fab, test_type), (fab, operator_id), (fab, event_date), (fab, test_hour),
        (fab, chip_type, test_type), (fab, chip_type, operator_id), (fab, chip_type, event_date), (fab, chip_type, test_hour),
        (fab, test_type, operator_id), (fab, test_type, event_date), (fab, test_type, test_hour),
        (fab, operator_id, event_date), (fab, operator_id, test_hour), (fab, event_date, test_hour))
    HAVING (chip_type IS NOT NULL)::INT + (test_type IS NOT NULL)::INT + (operator_id IS NOT NULL)::INT
         + (event_date IS NOT NULL)::INT + (test_hour IS NOT NULL)::INT
         = 5 - grouping(chip_type) - grouping(test_type) - grouping(operator_id) - grouping(event_date) - grouping(test_hour)
),
shares AS (
    SELECT fab, CAST(count(*) FILTER (WHERE NOT passed) AS DOUBLE) / count(*) AS p FROM rows_ GROUP BY fab
)
SELECT f.fab, chip_type, test_type, operator_id, event_date, test_hour, tests, failures, tests * p AS expected_failures,
       (failures - tests * p) / sqrt(tests * p * (1 - p)) AS score
FROM found f JOIN shares s ON f.fab = s.fab
WHERE p > 0 AND p < 1 AND tests >= 30 AND (failures - tests * p) / sqrt(tests * p * (1 - p)) >= 4
