"""Landing-line parsing against a brute-force parser built on Python's own
JSON reader, on the given landing lines and on made-up edge lines."""

import json
import math
import os
import re
from collections import Counter

import pytest

from yieldlens.schema import EVENT_FIELDS
from yieldlens.sources import landing
from yieldlens.sources.tables import read_landing_lines

TEXT_FIELDS = [f for f in EVENT_FIELDS if f not in ("measurement", "passed")]
SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _part(path, key):
    m = re.search(rf"(?:^|/){key}=([0-9]+)(?:/|$)", path)
    return int(m.group(1)) if m else None


def brute_force(path, line):
    """(row, error) of one line by the parsing rules; row is None for a
    blank line."""
    if line.strip() == "":
        return None, None
    try:
        obj = json.loads(line)
    except ValueError:
        obj = None
    ymd = tuple(_part(path, k) for k in ("year", "month", "day"))
    if not isinstance(obj, dict):
        return (None,) * 9 + ymd, "malformed"
    bad = False
    out = {}
    for f in TEXT_FIELDS:
        v = obj.get(f)
        out[f] = v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    m = obj.get("measurement")
    if m is None:
        out["measurement"] = None
    elif isinstance(m, (int, float)) and not isinstance(m, bool):
        out["measurement"] = float(m)
    elif isinstance(m, str) and m in SPECIAL:
        out["measurement"] = SPECIAL[m]
    else:
        out["measurement"], bad = None, True
    p = obj.get("passed")
    if p is None or isinstance(p, bool):
        out["passed"] = p
    else:
        out["passed"], bad = None, True
    return tuple(out[f] for f in EVENT_FIELDS) + ymd, ("bad_field" if bad else None)


def _norm(row):
    return tuple(("nan",) if isinstance(v, float) and v != v else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_matches_brute_force(spark, data_root, folder):
    lines = read_landing_lines(spark, os.path.join(data_root, folder))
    src = [(r.path, r.line_no, r.line) for r in lines.collect()]
    want = Counter()
    want_err = Counter()
    for path, no, line in src:
        row, err = brute_force(path, line)
        if row is not None:
            want[_norm(row)] += 1
        if err:
            want_err[(path, no, err)] += 1
    got = Counter(_norm(tuple(r)) for r in landing.scan_lines(lines).collect())
    assert got == want
    got_err = Counter((r.path, r.line_no, r.error) for r in landing.parse_errors(lines).collect())
    assert got_err == want_err


def test_edge_lines(spark):
    # Made-up landing lines covering each parsing rule.
    path = "chip_tests/year=2026/month=05/day=07/events-001.json"
    lines = [
        "",
        "   ",
        '{"event_id": "a", "measurement": "12.5", "passed": true, "fab": "X"}',
        '{"event_id": "b", "measurement": 1, "passed": 1}',
        '{"event_id": "c", "measurement": NaN, "passed": "true", "fab": {"k": 1}}',
        '{"event_id": "d", "measurement": "NaN", "passed": false}',
        '{"measurement": -Infinity, "chip_id": "Q410-1"}',
        '[{"event_id": "e"}]',
        '"just text"',
        '{"event_id": "f"} trailing',
        '{"event_id": "g", "chip_id": "Q410-1',
        '{"event_id": "h", "note": "x", "firmware": "1.2", "note2": {"event_id": "nested"}}',
        '{"event_id": "caf\\u00e9", "operator_id": null}',
        "{}",
        '{"event_id": "i"}{"event_id": "j"}',
        '{"event_id": "k"} junk}',
        "{'event_id': 'l'}",
        '{"event_id": "m"},"n":{"event_id": "n"}',
        '{"event_id": "o", "measurement": "+INF", "fab": "Y"}',
        '{"event_id": "p", "measurement": "-INF"}',
        '{"event_id": "q", "measurement": "+Infinity"}',
        '{"event_id": "r", "note": 1, "note": 2}',
    ]
    df = spark.createDataFrame([(path, i + 1, s) for i, s in enumerate(lines)], "path string, line_no long, line string")
    want = Counter(_norm(brute_force(path, s)[0]) for s in lines if brute_force(path, s)[0] is not None)
    got = Counter(_norm(tuple(r)) for r in landing.scan_lines(df).collect())
    assert got == want
    keys = {r.key_name: r.line_count for r in landing.unknown_keys(df).collect()}
    assert keys == {"note": 2, "firmware": 1, "note2": 1}
    errors = {r.line_no: r.error for r in landing.parse_errors(df).collect()}
    assert errors == {3: "bad_field", 4: "bad_field", 5: "bad_field", 8: "malformed", 9: "malformed",
                      10: "malformed", 11: "malformed", 15: "malformed", 16: "malformed", 17: "malformed",
                      18: "malformed", 19: "bad_field", 20: "bad_field", 21: "bad_field"}


def test_files_of_lines(spark, data_root):
    lines = read_landing_lines(spark, os.path.join(data_root, "sf0.01"))
    files = landing.files_of_lines(lines).collect()
    assert sum(r.lines for r in files) == lines.count()
    for r in files:
        assert (r.year, r.month, r.day) == tuple(_part(r.path, k) for k in ("year", "month", "day"))
