"""Edge rows of the curation rules, event-time parsing and rounding."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from yieldlens.functions import metrics as M
from yieldlens.functions.event_time import parse_event_ts, utc_date, utc_hour_start
from yieldlens.functions.metrics import exact_mean_from_parts, exact_mean_parts
from yieldlens.operators.validate import FLAG_NAMES, FabDomain, rejects, validate, with_flags
from yieldlens.schema import RAW_SCHEMA

FABS = ["KESTREL_N3", "ORCHID_N5", "BASALT_7nm"]


def raw_row(**kw):
    # Made-up test events; every field not given takes a plain valid value.
    base = dict(
        event_id="e1", chip_id="Q410-000000042", chip_type="Q410", fab="KESTREL_N3", test_type="eye_margin",
        measurement=0.5, passed=True, timestamp="2026-05-01T00:00:00", operator_id="OP_001",
        year=2026, month=5, day=1,
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


CASES = [
    ({}, True),
    ({"event_id": None}, False),
    ({"event_id": ""}, True),
    ({"chip_id": None}, False),
    ({"chip_id": "q410-000000042"}, False),
    ({"chip_id": "Q410-000000042\n"}, True),
    ({"chip_id": "Q410-000000042\n\n"}, False),
    ({"chip_id": "Q410-000000042\r"}, False),
    ({"chip_id": " Q410-000000042"}, False),
    ({"chip_id": "Q410000000042"}, False),
    ({"chip_id": "Ｑ410-000000042"}, False),
    ({"chip_id": "Q410-000000042" + "7" * 1500}, True),
    ({"measurement": None}, False),
    ({"measurement": float("nan")}, True),
    ({"measurement": float("inf")}, True),
    ({"measurement": float("-inf")}, False),
    ({"measurement": -0.0}, True),
    ({"measurement": -0.001}, False),
    ({"fab": None}, False),
    ({"fab": "kestrel_n3"}, False),
    ({"fab": "KESTREL_N3 "}, False),
    ({"fab": ""}, False),
    ({"fab": "UNKNOWN"}, False),
    ({"chip_type": None, "test_type": None, "passed": None, "timestamp": None, "operator_id": None}, True),
]


def test_validation_flags(spark):
    df = spark.createDataFrame([raw_row(**kw) for kw, _ in CASES], RAW_SCHEMA)
    fabs = FabDomain(spark.createDataFrame([(f,) for f in FABS], "fab string"))
    flags = with_flags(df, fabs).collect()
    assert [r.valid for r in flags] == [v for _, v in CASES]
    for r in flags:
        assert all(r[n] is not None for n in FLAG_NAMES + ["valid"])
    assert validate(df, fabs).count() == sum(v for _, v in CASES)


def test_rejects_collapse_copies_with_null_and_nan(spark):
    rows = [
        raw_row(fab=None),
        raw_row(fab=None),
        raw_row(fab=None, measurement=float("nan")),
        raw_row(fab=None, measurement=float("nan")),
        raw_row(fab=None, operator_id="OP_002"),
        raw_row(),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    fabs = FabDomain(spark.createDataFrame([(f,) for f in FABS], "fab string"))
    assert rejects(df, fabs).count() == 3


def test_fab_domain_join_path_matches_inline(spark):
    df = spark.createDataFrame([raw_row(**kw) for kw, _ in CASES], RAW_SCHEMA)
    codes = spark.createDataFrame([(f,) for f in FABS], "fab string")
    joined = FabDomain(codes, values=None)
    joined.values = None
    got = [r.valid for r in with_flags(df, joined).orderBy("chip_id", "fab", "measurement").collect()]
    want = [r.valid for r in with_flags(df, FabDomain(codes)).orderBy("chip_id", "fab", "measurement").collect()]
    assert got == want


UTC = dt.timezone.utc
TIMES = [
    ("2026-05-01T00:03:11", dt.datetime(2026, 5, 1, 0, 3, 11)),
    ("2026-05-01 00:03:11", dt.datetime(2026, 5, 1, 0, 3, 11)),
    ("2026-05-01T00:03:11Z", dt.datetime(2026, 5, 1, 0, 3, 11)),
    ("2026-05-01T00:03:11.5", dt.datetime(2026, 5, 1, 0, 3, 11, 500000)),
    ("2026-05-01T00:03:11.123456", dt.datetime(2026, 5, 1, 0, 3, 11, 123456)),
    ("2026-05-01T00:03:11+02:00", dt.datetime(2026, 4, 30, 22, 3, 11)),
    ("2026-05-01T23:30:00-05:00", dt.datetime(2026, 5, 2, 4, 30, 0)),
    ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
    ("2026-05-01T00:03:11.1234567", None),
    ("2026-05-01", None),
    ("2026-13-45T99:00:00", None),
    ("2026-02-30T00:00:00", None),
    ("2026-05-01T24:00:00", None),
    (" 2026-05-01T00:03:11", None),
    ("2026-05-01T00:03:11 ", None),
    ("2026-05-01T00:03:11\n", None),
    ("2026-05-01T00:03:11+0200", None),
    ("05/09/2026 10:11:12", None),
    ("1777777777", None),
    ("not-a-time", None),
    ("", None),
    (None, None),
]


def test_parse_event_ts(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([(s,) for s, _ in TIMES], "s string")
    out = df.select(parse_event_ts("s").alias("ts"), utc_date(parse_event_ts("s")).alias("d")).collect()
    assert [r.ts for r in out] == [w for _, w in TIMES]
    assert [r.d for r in out] == [w.date() if w else None for _, w in TIMES]


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIMES], "s string")
    expr = [F.unix_micros(parse_event_ts("s")).alias("m"), F.unix_date(utc_date(parse_event_ts("s"))).alias("d"),
            F.unix_micros(utc_hour_start(parse_event_ts("s"))).alias("h")]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        other = df.select(*expr).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert df.select(*expr).collect() == other


def _half_up(x: Fraction, digits: int) -> float:
    q = Decimal(x.numerator) / Decimal(x.denominator)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_pct_half_up_brute_force(spark):
    pairs = [(1, 8), (1, 16), (1, 32), (1, 64), (36, 41), (0, 5), (5, 5), (2, 3), (1, 3), (12345, 99991)]
    rnd = random.Random(7)
    pairs += [(rnd.randint(0, n), n) for n in (rnd.randint(1, 10**7) for _ in range(300))]
    df = spark.createDataFrame(pairs, "p long, t long")
    got = [r.v for r in df.select(M.pct_half_up("p", "t").alias("v")).collect()]
    want = [_half_up(Fraction(100 * p, t), 2) for p, t in pairs]
    assert got == want


def test_exact_mean_brute_force(spark):
    rnd = random.Random(11)
    groups = []
    for g in range(120):
        digits = rnd.choice([3, 3, 9, 14])
        vals = [round(rnd.uniform(0, rnd.choice([1, 100, 3000, 10**6])), digits) for _ in range(rnd.randint(1, 40))]
        if g % 17 == 0:
            vals.append(-0.0)
        groups.append(vals)
    groups += [[1.0005], [1.0015, 1.0025], [0.0005] * 3, [2.5e-4, 2.5e-4], [0.0004999999999], [0.00049999999999, 0.00050000000001], [1e-300]]
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    rows += [(1000, 1.0), (1000, float("nan")), (1001, 2.0), (1001, float("inf")), (1002, float("inf"))]
    df = spark.createDataFrame(rows, "g int, m double")
    out = {
        r.g: r.mean
        for r in df.groupBy("g").agg(*M.exact_mean_parts("m", "_m")).select(
            "g", M.exact_mean_from_parts("_m").alias("mean")
        ).collect()
    }
    for g, vals in enumerate(groups):
        exact = sum(Fraction(Decimal(repr(v))) for v in vals) / len(vals)
        assert out[g] == _half_up(exact, 3), (g, vals)
    assert out[1000] != out[1000]
    assert out[1001] == float("inf") and out[1002] == float("inf")


def test_long_lookups_fall_back_to_joins(spark, sf001, tmp_path):
    from yieldlens.operators.enrich import with_family
    from yieldlens.sources import tables

    path = tables.table_path(sf001, "chip_families")
    big = tables.read_lookup(spark, path, ["chip_type", "family", "launch_year"], max_rows=2)
    assert tables.lookup_rows(spark, path, ["chip_type", "family", "launch_year"], max_rows=2) is None
    small = tables.read_lookup(spark, path, ["chip_type", "family", "launch_year"])
    raw = spark.createDataFrame([raw_row(), raw_row(chip_type="Z990"), raw_row(chip_type=None)], RAW_SCHEMA)
    a = sorted(repr(tuple(r)) for r in with_family(raw, big, max_broadcast_rows=2).collect())
    b = sorted(repr(tuple(r)) for r in with_family(raw, small).collect())
    assert a == b and len(a) == 3


def test_means_of_very_large_readings(spark):
    rows = [("a", 1e19), ("a", 3e19), ("b", 1e300), ("c", 0.0005), ("c", 0.0005)]
    df = spark.createDataFrame(rows, "g string, v double").groupBy("g").agg(*exact_mean_parts("v", "_m"))
    assert {r.g: r.mean for r in df.select("g", exact_mean_from_parts("_m").alias("mean")).collect()} == {
        "a": 2e19, "b": 1e300, "c": 0.001
    }


def test_last_microsecond_of_a_far_day(spark):
    df = spark.createDataFrame([("2400-01-01T23:59:59.999999",)], "s string")
    assert str(df.select(utc_date(parse_event_ts("s"))).first()[0]) == "2400-01-01"
