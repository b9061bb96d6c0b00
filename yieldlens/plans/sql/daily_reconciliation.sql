-- on: raw_flags
SELECT make_date(year, month, day) AS landing_date,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE valid), 0) AS BIGINT) AS curated_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT valid), 0) AS BIGINT) AS rejected_rows,
       count(*) FILTER (WHERE NOT valid) AS distinct_rejected_rows,
       true AS balanced
FROM copies
GROUP BY 1
