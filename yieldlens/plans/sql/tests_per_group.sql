-- on: curated_rows
SELECT fab, chip_type, test_type, event_date, count(*) AS tests
FROM curated
GROUP BY fab, chip_type, test_type, event_date
