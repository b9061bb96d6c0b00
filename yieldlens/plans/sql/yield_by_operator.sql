-- on: curated_rows
SELECT operator_id, fab,
       count(*) AS tests,
       count(*) FILTER (WHERE NOT passed) AS failures,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
FROM curated
GROUP BY operator_id, fab
