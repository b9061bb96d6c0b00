-- on: curated_rows
, daily AS (
    SELECT event_date, fab, count(*) AS tests,
           CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
    FROM curated
    WHERE event_date IS NOT NULL
    GROUP BY event_date, fab
)
SELECT event_date, fab, tests, yield_pct,
       lag(event_date) OVER w AS prev_event_date,
       lag(yield_pct) OVER w AS prev_yield_pct,
       CAST(CAST(yield_pct AS DECIMAL(18,2)) - CAST(lag(yield_pct) OVER w AS DECIMAL(18,2)) AS DOUBLE) AS change_pts
FROM daily
WINDOW w AS (PARTITION BY fab ORDER BY event_date)
