-- on: curated_rows
, ordered AS (
    SELECT fab, test_type, chip_id, passed,
           row_number() OVER (PARTITION BY fab, test_type, chip_id
               ORDER BY (event_ts IS NULL), event_ts, event_id, measurement, passed NULLS FIRST, operator_id NULLS FIRST)
               AS k_first,
           row_number() OVER (PARTITION BY fab, test_type, chip_id
               ORDER BY (event_ts IS NULL), event_ts DESC, event_id DESC, measurement DESC,
                        passed DESC NULLS LAST, operator_id DESC NULLS LAST) AS k_last
    FROM curated
),
units AS (
    SELECT fab, test_type, chip_id, count(*) AS n,
           bool_or(k_first = 1 AND passed) AS first_ok,
           bool_or(k_last = 1 AND passed) AS last_ok
    FROM ordered
    GROUP BY fab, test_type, chip_id
)
SELECT fab, test_type, count(*) AS units, CAST(sum(n) AS BIGINT) AS tests,
       count(*) FILTER (WHERE first_ok) AS first_pass_units,
       count(*) FILTER (WHERE last_ok) AS final_pass_units,
       CAST((20000 * count(*) FILTER (WHERE first_ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS first_pass_yield_pct,
       CAST((20000 * count(*) FILTER (WHERE last_ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS final_yield_pct
FROM units
GROUP BY fab, test_type
