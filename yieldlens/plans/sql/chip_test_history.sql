-- on: curated_rows
, chips AS (
    SELECT chip_id
    FROM curated
    WHERE NOT passed
    GROUP BY chip_id, chip_type, fab
    HAVING count(*) >= 3
    ORDER BY count(*) DESC, chip_id ASC NULLS LAST, chip_type ASC NULLS LAST, fab ASC NULLS LAST
    LIMIT 20
)
SELECT chip_id, fab, test_type, event_ts, measurement, passed, operator_id, event_id,
       CAST(row_number() OVER (PARTITION BY chip_id, fab, test_type
                               ORDER BY event_ts ASC NULLS LAST, event_id ASC NULLS LAST, measurement ASC NULLS LAST)
            AS INTEGER) AS attempt
FROM curated
WHERE chip_id IN (SELECT chip_id FROM chips)
