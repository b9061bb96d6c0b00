-- on: curated_rows
SELECT * REPLACE (CASE WHEN chip_type = 'Z990' THEN 'Zinnia' ELSE family END AS family,
                  CASE WHEN chip_type = 'Z990' THEN '2026' ELSE launch_year END AS launch_year)
FROM curated
