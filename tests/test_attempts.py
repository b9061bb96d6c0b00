"""Attempt numbering of a heavily tested chip against a brute-force sort."""

import datetime as dt
import random

from yieldlens.plans.reports import number_attempts


def test_number_attempts_brute_force(spark):
    # Made-up test rows: one hot chip over a few minutes, ties, untimed rows.
    rnd = random.Random(9)
    base = dt.datetime(2026, 5, 3, 23, 58, 0)
    rows = []
    for n in range(6000):
        fab = rnd.choice(["KESTREL_N3", "ORCHID_N5"])
        test = rnd.choice(["eye_margin", "junction_temp", None])
        ts = None if rnd.random() < 0.1 else base + dt.timedelta(seconds=rnd.randint(0, 400), microseconds=rnd.choice([0, 1]))
        eid = rnd.choice(["", "a", "ab", "b", "ff", "éx"]) + f"{rnd.randint(0, 50):02d}"
        rows.append(("Q410-000000001", fab, test, ts, eid, float(rnd.randint(0, 5))))
    df = spark.createDataFrame(rows, "chip_id string, fab string, test_type string, event_ts timestamp, event_id string, measurement double")
    got = number_attempts(df).collect()
    groups = {}
    for r in got:
        groups.setdefault((r.chip_id, r.fab, r.test_type), []).append(r)
    for rs in groups.values():
        def key(r):
            return (r.event_ts is None, r.event_ts or base, r.event_id.encode("utf-8"), r.measurement)
        ordered = sorted(rs, key=key)
        assert sorted(r.attempt for r in rs) == list(range(1, len(rs) + 1))
        for prev, cur in zip(ordered, ordered[1:]):
            if key(prev) < key(cur):
                assert prev.attempt < cur.attempt
