-- on: curated_rows
SELECT fab, event_date, count(*) AS row_count, CAST(1 AS BIGINT) AS files
FROM curated
GROUP BY fab, event_date
