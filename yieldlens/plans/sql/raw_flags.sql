-- Raw rows with the five check flags; the start of the raw-quality statements.
WITH flagged AS (
    SELECT *,
           event_id IS NOT NULL AS has_event_id,
           coalesce(regexp_full_match(chip_id, '[A-Z][0-9]+-[0-9]+\n?'), false) AS chip_id_ok,
           measurement IS NOT NULL AS has_measurement,
           coalesce(measurement >= 0, false) AS measurement_ok,
           coalesce(fab IN (SELECT fab FROM fab_codes), false) AS fab_ok
    FROM test_events
),
raw AS (
    SELECT *, has_event_id AND chip_id_ok AND has_measurement AND measurement_ok AND fab_ok AS valid
    FROM flagged
),
copies AS (
    SELECT event_id, chip_id, chip_type, fab, test_type, measurement, passed, "timestamp", operator_id,
           year, month, day, has_event_id, chip_id_ok, has_measurement, measurement_ok, fab_ok, valid,
           count(*) AS copies
    FROM raw
    GROUP BY ALL
)
