-- on: curated_rows
, cells AS (
    SELECT fab, 100.0 * count(*) FILTER (WHERE passed) OVER (PARTITION BY chip_type, test_type)
                / count(*) OVER (PARTITION BY chip_type, test_type) AS cell,
           100.0 * count(*) FILTER (WHERE passed) OVER () / count(*) OVER () AS overall, passed
    FROM curated
),
plants AS (
    SELECT fab, count(*) AS tests, 100.0 * count(*) FILTER (WHERE passed) / count(*) AS own,
           avg(cell) AS expected, max(overall) AS overall
    FROM cells GROUP BY fab
)
SELECT fab, tests, round(own, 2) AS yield_pct, round(expected, 2) AS expected_pct, round(own - overall, 2) + 0 AS gap_pts,
       round(expected - overall, 2) + 0 AS mix_pts, round(own - expected, 2) + 0 AS own_pts
FROM plants
