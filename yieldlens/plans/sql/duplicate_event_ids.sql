-- on: raw_flags
SELECT event_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM copies
WHERE event_id IS NOT NULL
GROUP BY event_id
HAVING sum(copies) >= 2
