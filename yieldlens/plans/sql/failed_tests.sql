-- on: curated_rows
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, operator_id, event_ts, event_date
FROM curated
WHERE NOT passed
