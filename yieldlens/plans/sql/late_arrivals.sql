-- on: curated_rows
SELECT make_date(year, month, day) AS landing_date, event_date, fab,
       CAST(make_date(year, month, day) - event_date AS INTEGER) AS days_late,
       count(*) AS row_count
FROM curated
WHERE event_date IS NOT NULL AND event_date <> make_date(year, month, day)
GROUP BY 1, 2, 3, 4
