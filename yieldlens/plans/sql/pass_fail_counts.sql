-- on: curated_rows
SELECT fab, count(*) AS tests,
       count(*) FILTER (WHERE passed) AS passes,
       count(*) FILTER (WHERE NOT passed) AS failures,
       count(*) FILTER (WHERE passed IS NULL) AS unknown_outcomes
FROM curated
GROUP BY fab
