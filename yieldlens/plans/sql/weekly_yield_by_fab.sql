-- on: curated_rows
SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, fab,
       count(*) AS tests,
       count(*) FILTER (WHERE passed) AS passes,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
FROM curated
WHERE event_date IS NOT NULL
GROUP BY 1, fab
