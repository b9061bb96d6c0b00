"""Finding secrets in texts.

Three patterns find what looks like a secret by its surroundings or prefix:
values assigned to names such as `password`, access keys, and long hex strings.

Other secrets only stand out by being random.  Each long string of encoding
characters is taken for the smallest encoding that has all of them, and a
battery of tests asks how likely a random string of that encoding is to look as
uneven: a chi-squared test of the symbols and of the kinds of symbols, a runs
test, and the correlation of neighbours.  Ordinary names and paths fail it.  How
far a string must fail before it counts as ordinary is set per class of lengths,
by false-discovery control over all strings of the corpus: among the strings
dismissed there, the expected share of random ones stays below a bound.  What is
not dismissed is reported.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.llm.tables import other_columns, stored

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
# Encodings by size, each with its symbols in order of their values.
ENCODINGS = (
    DIGITS + LOWER[:6],
    DIGITS + UPPER[:6],
    UPPER + DIGITS[2:8],
    DIGITS + LOWER,
    DIGITS + UPPER,
    UPPER + LOWER + DIGITS,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
)
# Shorter strings are too short for any of the tests to tell.
RANDOM_CHARS = 20
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % RANDOM_CHARS)
# Test levels are kept as whole powers of this, down to LEVELS of them.
STEP, LEVELS = 2**-0.25, 256


def known_patterns(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the secrets that patterns find."""
    found = [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text)]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def _above(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _chi_squared(counts: list[int], shares: list[float]) -> float:
    """The chance of counts at least this uneven, by the cube-root normal
    approximation of the chi-squared distribution."""
    n, free = sum(counts), len(counts) - 1
    if not free:
        return 1.0
    total = sum((c - n * s) ** 2 / (n * s) for c, s in zip(counts, shares))
    spread = 2 / (9 * free)
    return _above(((total / free) ** (1 / 3) - 1 + spread) / math.sqrt(spread))


def _kind_of(symbol: str) -> int:
    return 0 if symbol.isdigit() else 1 if symbol.islower() else 2 if symbol.isupper() else 3


def randomness(text: str) -> float:
    """The level at which the battery rejects that `text` is random: the least
    of its tests' chances, times their number.  0 outside all encodings."""
    text = text.rstrip("=")
    symbols = set(text)
    encoding = next((e for e in ENCODINGS if symbols <= set(e)), None)
    if encoding is None:
        return 0.0
    n, size = len(text), len(encoding)
    values = [encoding.index(c) for c in text]
    # Neighbouring symbols share a cell, so that each cell expects some.
    cells = min(size, max(2, n // 4))
    counts, widths = [0] * cells, [0] * cells
    for v in range(size):
        widths[v * cells // size] += 1
    for v in values:
        counts[v * cells // size] += 1
    even = _chi_squared(counts, [w / size for w in widths])
    kinds, shares = [0] * 4, [0.0] * 4
    for c in encoding:
        shares[_kind_of(c)] += 1 / size
    for c in text:
        kinds[_kind_of(c)] += 1
    mixed = _chi_squared(*zip(*((k, s) for k, s in zip(kinds, shares) if s)))
    high = [v >= size // 2 for v in values]
    a = sum(high)
    b = n - a
    if not a or not b:
        return 0.0
    runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
    middle = 2 * a * b / n + 1
    spread = math.sqrt((middle - 1) * (middle - 2) / (n - 1)) or 1.0
    alternating = 2 * _above(abs(runs - middle) / spread)
    mean = sum(values) / n
    around = [v - mean for v in values]
    correlation = sum(x * y for x, y in zip(around, around[1:])) / sum(x * x for x in around)
    serial = 2 * _above(abs(correlation + 1 / n) * math.sqrt(n))
    return min(1.0, 4 * min(even, mixed, alternating, serial))


def level(chance: float) -> int:
    """The chance as a number of STEPs below 1, rounded towards 1."""
    return min(LEVELS, int(math.log(chance, STEP))) if chance > 0 else LEVELS


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("level", pa.int32())])
    for batch in batches:
        rows = []
        for text in batch.column(0).to_pylist():
            spans = known_patterns(text)
            known = sorted((start, end) for _, start, end in spans)
            out = [{"start": s, "end": e, "kind": kind, "level": None} for kind, s, e in spans]
            at = 0
            for m in ENCODED.finditer(text):
                while at < len(known) and known[at][1] <= m.start():
                    at += 1
                if not any(s < m.end() and m.start() < e for s, e in known[at : at + len(KINDS)]):
                    out.append({"start": m.start(), "end": m.end(), "kind": "random", "level": level(randomness(m[0]))})
            rows.append(out)
        yield pa.record_batch([*batch.columns[1:], pa.array(rows, pa.list_(span))], names=[*batch.schema.names[1:], "spans"])


def _length_class(span: Column) -> Column:
    """4 for lengths below 32 characters, then one more per doubling."""
    return F.greatest(F.lit(4), F.floor(F.log2(span["end"] - span["start"]))).cast("int")


def dismissal_levels(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """Per class of lengths, the level from which strings count as ordinary.

    `counts` holds (class, level, strings).  The step-up rule takes the weakest
    level at which the random strings expected beyond it are at most
    `false_share` of all strings beyond it.
    """
    out = {}
    for length in {c[0] for c in counts}:
        own = {lv: n for c, lv, n in counts if c == length}
        total, beyond = sum(own.values()), 0
        out[length] = LEVELS
        for lv in range(LEVELS, -1, -1):
            beyond += own.get(lv, 0)
            if total * STEP**lv <= false_share * beyond:
                out[length] = lv
    return out


def find_secrets(docs: DataFrame, text_col: str = "text", false_share: float = 0.05) -> DataFrame:
    """Each row of `docs`, with `secrets` in place of its text: an array of
    (`start`, `end`, `kind`), sorted by start and then in the order of KINDS.

    Positions count characters, the end excluded.  Missing and empty texts have
    no secrets; equal texts have equal ones.  A string that overlaps what a
    pattern found isn't tested for randomness.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(text.alias("text"), F.struct(*other_columns(docs, ["secrets", text_col])).alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    spans = "array<struct<start:bigint,end:bigint,kind:string,level:int>>"
    found = stored(rows.mapInArrow(_scan, f"row {kind}, spans {spans}"), "secrets")
    tested = found.select(F.explode("spans").alias("s")).where("s.kind = 'random'")
    # At most a row for each of some 30 classes and each level.
    counts = tested.groupBy(_length_class(F.col("s")).alias("class"), "s.level").count().collect()
    levels = dismissal_levels([tuple(r) for r in counts], false_share) or {0: 0}
    bound = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    kinds = F.array(*map(F.lit, KINDS))
    left = F.filter("spans", lambda s: (s["kind"] != "random") | (s["level"] < bound[_length_class(s)]))
    keyed = F.transform(left, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind")))
    named = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    return found.select("row.*", F.transform(F.array_sort(keyed), named).alias("secrets"))
