-- on: curated_rows
SELECT fab, chip_type,
       count(*) AS total_tests,
       count(*) FILTER (WHERE passed) AS passes,
       count(*) FILTER (WHERE NOT passed) AS failures,
       CAST((20000 * count(*) FILTER (WHERE passed) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS yield_pct
FROM curated
WHERE fab IN ('ORCHID_N5') AND event_date BETWEEN DATE '2026-05-10' AND DATE '2026-05-12'
GROUP BY fab, chip_type
