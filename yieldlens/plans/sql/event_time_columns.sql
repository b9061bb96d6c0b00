-- on: curated_rows
SELECT "timestamp", any_value(event_ts) AS event_ts, any_value(event_date) AS event_date, count(*) AS row_count
FROM curated
GROUP BY "timestamp"
