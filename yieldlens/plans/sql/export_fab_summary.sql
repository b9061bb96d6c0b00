-- on: curated_rows
SELECT fab, count(*) AS total,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
FROM curated
GROUP BY fab
