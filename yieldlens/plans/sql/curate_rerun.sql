-- on: raw_flags
, once AS (
    SELECT DISTINCT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
           year, month, day
    FROM raw
    WHERE NOT valid
)
SELECT * FROM once
UNION ALL
SELECT * FROM once
