-- on: raw_flags
SELECT event_id, chip_id, fab, measurement, has_event_id, chip_id_ok, has_measurement, measurement_ok, fab_ok, valid
FROM raw
