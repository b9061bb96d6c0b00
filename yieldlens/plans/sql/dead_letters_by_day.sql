-- on: raw_flags
SELECT make_date(year, month, day) AS landing_date,
       CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT valid), 0) AS BIGINT) AS rejected_rows,
       count(*) FILTER (WHERE NOT valid) AS distinct_rejected_rows,
       CAST((20000 * coalesce(sum(copies) FILTER (WHERE NOT valid), 0) + sum(copies)) // (2 * sum(copies)) AS DOUBLE) / 100 AS reject_pct
FROM copies
GROUP BY 1
HAVING count(*) FILTER (WHERE NOT valid) > 0
