-- on: raw_flags
SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id, year, month, day,
       copies
FROM copies
WHERE copies >= 2
