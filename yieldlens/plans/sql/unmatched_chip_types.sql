-- on: curated_rows
SELECT chip_type, count(*) AS row_count
FROM curated
WHERE chip_type IS NULL OR chip_type NOT IN (SELECT chip_type FROM chip_families)
GROUP BY chip_type
