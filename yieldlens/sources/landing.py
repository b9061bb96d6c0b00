"""Parsing of raw JSON landing lines into typed raw events.

A landing line is one line of a file under chip_tests/year=/month=/day=.
Lines are parsed by Spark's JSON parser against the fixed nine-field
schema (never an inferred one), JVM-side and in parallel.  The typed parse
nulls a field of the wrong JSON type, keeps the others and marks the line
in a corrupt-record column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlens.schema import EVENT_FIELDS, EVENT_SCHEMA, LANDING_FIELDS
from yieldlens.sources.storage import partition_folders

_CORRUPT = "_corrupt_line"
_WRAPPED_SCHEMA = T.StructType(
    [T.StructField("line", EVENT_SCHEMA), T.StructField("end", T.IntegerType()), T.StructField(_CORRUPT, T.StringType())]
)

_MAP_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
_JSON_OPTIONS = _MAP_OPTIONS | {"columnNameOfCorruptRecord": _CORRUPT}

def is_blank(line: str | Column = "line") -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return line.rlike(r"\A\s*\z")


def path_part(path: str | Column, key: str) -> Column:
    """Integer value of a `key=NNN` directory in a path; NULL when absent."""
    path = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(path, rf"(?:^|/){key}=([0-9]+)(?:/|$)", 1)
    return F.when(text != "", text.try_cast("int"))


def key_map(line: str | Column = "line") -> Column:
    """The line's top-level keys mapped to their JSON text; NULL when the
    line is not a JSON object."""
    line = F.col(line) if isinstance(line, str) else line
    return F.from_json(line, "map<string,string>", _MAP_OPTIONS)


def with_parsed(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `_typed` (the nine fields), `_bad` (a field has the wrong type) and
    `_is_object` (the line is one complete JSON object).

    Spark's parser stops after the first value, so each line is parsed as the
    value of a key that another key follows: it is complete only if the second
    key is reached and the line brought no key of its own at that level.
    """
    text = F.col(line)
    wrapped = F.concat(F.lit('{"line":'), text, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, _WRAPPED_SCHEMA, _JSON_OPTIONS)
    out = lines.withColumn("_parsed", parsed).withColumn("_typed", F.col("_parsed.line"))
    # The parser also takes these spellings of infinity, which aren't ours.
    odd = (F.abs("_typed.measurement") == float("inf")) & text.rlike(r'"measurement"\s*:\s*"?([+-]?INF|\+Infinity)\b')
    out = out.withColumn("_odd", F.coalesce(odd, F.lit(False)))
    out = out.withColumn("_bad", F.col(f"_parsed.{_CORRUPT}").isNotNull() | F.col("_odd"))
    one = ~text.rlike(r"\}\s*,") | (F.size(key_map(wrapped)) == 2)
    whole = F.col("_parsed.line").isNotNull() & F.col("_parsed.end").isNotNull() & one
    return out.withColumn("_is_object", F.coalesce(whole & text.rlike(r"\A\s*\{"), F.lit(False)))


def event_columns() -> list[Column]:
    """The nine event fields of a parsed line; all NULL for a broken line."""
    usable = {f: F.col("_is_object") for f in EVENT_FIELDS} | {"measurement": F.col("_is_object") & ~F.col("_odd")}
    return [F.when(usable[f], F.col(f"_typed.{f}")).alias(f) for f in EVENT_FIELDS]


def landing_columns(path: str = "path") -> list[Column]:
    return [path_part(path, k).alias(k) for k in LANDING_FIELDS]


def scan_lines(lines: DataFrame, line: str = "line", path: str = "path") -> DataFrame:
    """Typed raw events from landing lines: one row per non-blank line, the
    landing-directory parts taken from the path."""
    parsed = with_parsed(lines.where(~is_blank(line)), line)
    return parsed.select(*event_columns(), *landing_columns(path))


def parse_errors(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one complete JSON object (`malformed`) or
    hold a value of the wrong JSON type for a typed field (`bad_field`)."""
    parsed = with_parsed(lines.where(~is_blank("line")))
    error = F.when(~F.col("_is_object"), F.lit("malformed")).when(F.col("_bad"), F.lit("bad_field"))
    out = parsed.withColumn("error", error).where(F.col("error").isNotNull())
    return out.select("path", "line_no", "line", "error")


def unknown_keys(lines: DataFrame, known: list[str] = EVENT_FIELDS) -> DataFrame:
    """Top-level keys outside the known fields, with the number of lines
    holding each (a line counts once per key)."""
    keys = with_parsed(lines.where(~is_blank("line"))).where("_is_object").select(F.map_keys(key_map("line")).alias("_keys"))
    keys = keys.select(F.explode(F.array_distinct("_keys")).alias("key_name"))
    keys = keys.where(~F.col("key_name").isin(known))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("line_count"))


def files_of_lines(lines: DataFrame) -> DataFrame:
    """One row per landing file with its directory parts and line count."""
    per_file = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"))
    return per_file.select("path", *landing_columns("path"), "lines")


def day_folder(root: str, day: date) -> str:
    """The folder of one landing day; month and day are zero-padded."""
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def landed_days(spark: SparkSession, root: str) -> list[date]:
    """The landing days that have a folder, oldest first."""
    parts = partition_folders(spark, root, 3)
    return sorted(date(*(int(name.split("=")[1]) for name in part.split("/"))) for part in parts)


def read_landing_folder(spark: SparkSession, root: str, day: date | None = None) -> DataFrame:
    """Raw events from a JSON landing folder (year=/month=/day= layout),
    line by line under the same rules as `scan_lines`, so a folder and its
    lines table give the same rows.  With `day` only that day's folder is
    listed and read."""
    if day is not None:
        root = day_folder(root, day)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    return scan_lines(lines)
