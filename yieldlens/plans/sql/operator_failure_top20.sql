-- on: curated_rows
SELECT operator_id, count(*) AS tests,
       count(*) FILTER (WHERE NOT passed) AS failures,
       CAST((20000 * count(*) FILTER (WHERE NOT passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS failure_pct
FROM curated
WHERE operator_id IS NOT NULL
GROUP BY operator_id
HAVING count(*) FILTER (WHERE NOT passed) > 0
ORDER BY failures DESC, operator_id ASC
LIMIT 20
