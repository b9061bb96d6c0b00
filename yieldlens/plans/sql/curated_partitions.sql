-- on: curated_rows
SELECT fab, event_date, count(*) AS row_count FROM curated GROUP BY fab, event_date
