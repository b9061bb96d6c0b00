-- on: curated_rows
SELECT family, launch_year, fab,
       count(*) AS total_tests,
       count(*) FILTER (WHERE passed) AS passes,
       count(*) FILTER (WHERE NOT passed) AS failures,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
FROM curated
GROUP BY family, launch_year, fab
