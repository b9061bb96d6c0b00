SELECT count(*) AS raw_rows FROM test_events
