-- on: curated_rows
, required AS (
    SELECT unnest(['supply_ripple', 'junction_temp', 'dram_throughput', 'eye_margin']) AS test_type
),
judged AS (
    SELECT c.fab, c.chip_id, c.test_type, c.passed,
           rank() OVER (PARTITION BY c.fab, c.chip_id, c.test_type ORDER BY c.event_ts DESC NULLS LAST) AS attempt
    FROM curated c JOIN required r ON c.test_type = r.test_type
    WHERE c.passed IS NOT NULL
),
verdicts AS (
    SELECT fab, chip_id, test_type, bool_and(passed) AS ok FROM judged WHERE attempt = 1 GROUP BY ALL
),
counts AS (
    SELECT u.fab, u.chip_id, count(*) FILTER (WHERE ok) AS passed_tests, count(*) FILTER (WHERE NOT ok) AS failed_tests
    FROM (SELECT DISTINCT fab, chip_id FROM curated) u LEFT JOIN verdicts v ON u.fab = v.fab AND u.chip_id = v.chip_id
    GROUP BY ALL
)
SELECT fab, chip_id, passed_tests, failed_tests, 4 - passed_tests - failed_tests AS missing_tests,
       CASE WHEN failed_tests > 0 THEN 'scrap' WHEN passed_tests < 4 THEN 'hold' ELSE 'ship' END AS disposition
FROM counts
