-- on: curated_rows
SELECT fab, "timestamp", count(*) AS row_count
FROM curated
WHERE event_ts IS NULL
GROUP BY fab, "timestamp"
