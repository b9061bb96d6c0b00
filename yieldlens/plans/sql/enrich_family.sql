-- on: curated_rows
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id, year, month, day,
       family, launch_year
FROM curated
