"""Event-time parsing against a brute-force parser on generated strings."""

import datetime as dt
import random
import re

from yieldlens.functions.event_time import parse_event_ts, utc_date

LAYOUT = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
)


def brute_force(text):
    if text is None:
        return None
    m = LAYOUT.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    zone = m.group(8)
    try:
        local = dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return local - offset


def generated(n, seed=5):
    # Made-up timestamp texts: valid layouts, impossible dates and broken forms.
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        y = rnd.choice([1970, 2024, 2026, 2100])
        mo = rnd.choice([1, 2, 4, 5, 12, 0, 13])
        d = rnd.choice([1, 28, 29, 30, 31, 0, 32])
        h, mi, s = rnd.choice([0, 12, 23, 24]), rnd.choice([0, 59, 60]), rnd.choice([0, 59, 60])
        text = f"{y:04d}-{mo:02d}-{d:02d}{rnd.choice('T T')}{h:02d}:{mi:02d}:{s:02d}"
        if rnd.random() < 0.4:
            text += "." + "".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 7)))
        r = rnd.random()
        if r < 0.25:
            text += "Z"
        elif r < 0.5:
            text += f"{rnd.choice('+-')}{rnd.randint(0, 14):02d}:{rnd.choice([0, 30, 45]):02d}"
        elif r < 0.55:
            text += rnd.choice([" ", "\n", "+0200", "z", "UTC"])
        if rnd.random() < 0.05:
            text = rnd.choice([" ", "x"]) + text
        out.append(text)
    return out + [None, "", "not-a-time"]


def test_parse_matches_brute_force(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    texts = generated(3000)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_event_ts("s").alias("ts"), utc_date(parse_event_ts("s")).alias("d")).collect()
    for r in got:
        want = brute_force(r.s)
        assert r.ts == want, r.s
        assert r.d == (want.date() if want else None), r.s
