-- on: raw_flags
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE valid), 0) AS BIGINT) AS valid_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE NOT valid), 0) AS BIGINT) AS rejected_rows,
       count(*) FILTER (WHERE NOT valid) AS distinct_rejected_rows
FROM copies
