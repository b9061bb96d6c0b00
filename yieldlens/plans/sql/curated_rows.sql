-- Curated rows: the valid raw events with family, event time and date.
WITH valid AS (
    SELECT *
    FROM test_events
    WHERE event_id IS NOT NULL
      AND coalesce(regexp_full_match(chip_id, '[A-Z][0-9]+-[0-9]+\n?'), false)
      AND measurement IS NOT NULL
      AND measurement >= 0
      AND fab IN (SELECT fab FROM fab_codes)
),
timed AS (
    SELECT v.*,
           CASE WHEN regexp_full_match(v."timestamp",
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN timezone('UTC', try_cast(
                     CASE WHEN regexp_matches(v."timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN v."timestamp"
                          ELSE v."timestamp" || '+00:00' END AS TIMESTAMPTZ))
           END AS event_ts
    FROM valid v
),
curated AS (
    SELECT t.chip_type, t.event_id, t.chip_id, t.test_type, t.measurement, t.passed, t."timestamp",
           t.operator_id, t.year, t.month, t.day, f.family, f.launch_year, t.event_ts, t.fab,
           CAST(t.event_ts AS DATE) AS event_date
    FROM timed t
    LEFT JOIN chip_families f ON t.chip_type = f.chip_type
)
