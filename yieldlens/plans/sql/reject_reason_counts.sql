-- on: raw_flags
, reasons AS (
    SELECT 'event_id_missing' AS check_name, NOT has_event_id AS hit, copies FROM copies
    UNION ALL SELECT 'chip_id_malformed', NOT chip_id_ok, copies FROM copies
    UNION ALL SELECT 'measurement_missing', NOT has_measurement, copies FROM copies
    UNION ALL SELECT 'measurement_negative', has_measurement AND NOT measurement_ok, copies FROM copies
    UNION ALL SELECT 'fab_unknown', NOT fab_ok, copies FROM copies
)
SELECT check_name,
       CAST(coalesce(sum(copies) FILTER (WHERE hit), 0) AS BIGINT) AS row_count,
       count(*) FILTER (WHERE hit) AS distinct_rows
FROM reasons
GROUP BY check_name
