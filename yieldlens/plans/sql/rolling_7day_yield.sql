-- on: curated_rows
, daily AS (
    SELECT fab, event_date, count(*) AS t, count(*) FILTER (WHERE passed) AS p
    FROM curated
    WHERE event_date IS NOT NULL
    GROUP BY fab, event_date
),
win AS (
    SELECT a.event_date, a.fab, CAST(sum(b.t) AS BIGINT) AS window_tests, CAST(sum(b.p) AS BIGINT) AS window_passes
    FROM daily a
    JOIN daily b ON a.fab = b.fab AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
    GROUP BY a.event_date, a.fab
)
SELECT event_date, fab, window_tests, window_passes,
       CAST((20000 * window_passes + window_tests) // (2 * window_tests) AS DOUBLE) / 100 AS yield_7d_pct
FROM win
