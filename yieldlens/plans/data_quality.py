"""Reports on raw input quality: why rows are rejected, duplicates, late
and unparseable events, and per-day reconciliation of the curation job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions import metrics as M
from yieldlens.functions.event_time import landing_date, parse_event_ts, utc_date
from yieldlens.operators.validate import FLAG_NAMES, FabDomain, row_copies, with_flags
from yieldlens.schema import RAW_COLUMNS


def _asc(*cols):
    return [F.asc_nulls_last(c) for c in cols]


def validation_flags(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Each of the five checks, and their conjunction, for every raw row."""
    flagged = with_flags(raw, fabs)
    return flagged.select("event_id", "chip_id", "fab", "measurement", *FLAG_NAMES, "valid")


def _reject_copies(raw: DataFrame, fabs: FabDomain, keys: tuple[str, ...] = ()) -> DataFrame:
    """Copy counts per distinct rejected row, plus one count of valid rows.

    Rejected rows are grouped on all twelve columns (with their flags, in
    the struct `_row`); valid rows all share the NULL key, so the map side
    folds them into one row per task and only the rejected rows travel at
    full width through the shuffle.  `keys` adds grouping columns, such as
    the landing day.
    """
    flagged = with_flags(raw, fabs)
    row = F.when(~F.col("valid"), F.struct(*RAW_COLUMNS, *FLAG_NAMES))
    return flagged.groupBy(*keys, row.alias("_row")).agg(M.rows().alias("copies"))


def _rejected():
    return F.col("_row").isNotNull()


def _reasons() -> list:
    """Reject reasons and the flag condition that counts a row under each;
    the flags are those of the rejected row in `_row`."""
    def f(name: str):
        return F.col(f"_row.{name}")

    return [
        ("event_id_missing", ~f("has_event_id")),
        ("chip_id_malformed", ~f("chip_id_ok")),
        ("measurement_missing", ~f("has_measurement")),
        ("measurement_negative", f("has_measurement") & ~f("measurement_ok")),
        ("fab_unknown", ~f("fab_ok")),
    ]


def reject_reason_counts(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Rows and distinct rows failing each check; always five rows."""
    rows = _reject_copies(raw, fabs)
    reasons = _reasons()
    aggs = []
    for name, cond in reasons:
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("long").alias(f"{name}_rows"))
        aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}_distinct"))
    totals = rows.agg(*aggs)
    stack_args = ", ".join(f"'{n}', `{n}_rows`, `{n}_distinct`" for n, _ in reasons)
    return totals.selectExpr(f"stack({len(reasons)}, {stack_args}) as (check_name, row_count, distinct_rows)")


def row_counts(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Raw, valid, rejected and distinct rejected row counts in one pass."""
    rows = _reject_copies(raw, fabs)
    return rows.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(~_rejected(), F.col("copies"))), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum(F.when(_rejected(), F.col("copies"))), F.lit(0)).cast("long").alias("rejected_rows"),
        F.count_if(_rejected()).alias("distinct_rejected_rows"),
    )


def _per_landing_day(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    rows = _reject_copies(raw, fabs, ("year", "month", "day"))
    per_day = rows.groupBy("year", "month", "day").agg(
        F.sum("copies").cast("long").alias("raw_rows"),
        F.coalesce(F.sum(F.when(_rejected(), F.col("copies"))), F.lit(0)).cast("long").alias("rejected_rows"),
        F.count_if(_rejected()).alias("distinct_rejected_rows"),
        F.coalesce(F.sum(F.when(~_rejected(), F.col("copies"))), F.lit(0)).cast("long").alias("valid_rows"),
    )
    return per_day.withColumn("landing_date", landing_date())


def dead_letters_by_day(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Raw rows, rejects and reject share per landing day with rejects."""
    out = _per_landing_day(raw, fabs).where(F.col("rejected_rows") > 0)
    out = out.groupBy("landing_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "rejected_rows", "distinct_rejected_rows")]
    )
    out = out.withColumn("reject_pct", M.pct_half_up("rejected_rows", "raw_rows"))
    return out.select("landing_date", "raw_rows", "rejected_rows", "distinct_rejected_rows", "reject_pct").orderBy(
        *_asc("landing_date")
    )


def daily_reconciliation(raw: DataFrame, fabs: FabDomain, curated: DataFrame) -> DataFrame:
    """Raw rows in, curated rows out and rejects per landing day.

    `curated` is the curated table, counted independently of the raw side so
    a row lost or doubled on the way shows up as an imbalance.
    """
    raw_side = _per_landing_day(raw, fabs).groupBy("landing_date").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("raw_rows", "rejected_rows", "distinct_rejected_rows")]
    )
    cur_side = (
        curated.groupBy("year", "month", "day")
        .agg(M.rows().alias("curated_rows"))
        .withColumn("_ld", landing_date())
        .groupBy("_ld")
        .agg(F.sum("curated_rows").cast("long").alias("curated_rows"))
    )
    out = raw_side.join(cur_side, raw_side["landing_date"].eqNullSafe(cur_side["_ld"]), "left")
    out = out.withColumn("curated_rows", F.coalesce("curated_rows", F.lit(0)).cast("long"))
    out = out.withColumn("balanced", F.col("raw_rows") == F.col("curated_rows") + F.col("rejected_rows"))
    return out.select(
        "landing_date", "raw_rows", "curated_rows", "rejected_rows", "distinct_rejected_rows", "balanced"
    ).orderBy(*_asc("landing_date"))


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids carried by two or more raw rows, and how many distinct rows
    carry them (1 = exact copies only)."""
    copies = row_copies(raw.where(F.col("event_id").isNotNull()))
    out = copies.groupBy("event_id").agg(
        F.sum("copies").cast("long").alias("row_count"), M.rows().alias("distinct_rows")
    )
    return out.where(F.col("row_count") >= 2).orderBy(*_asc("event_id"))


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows delivered two or more times as identical copies."""
    return row_copies(raw).where(F.col("copies") >= 2).select(*RAW_COLUMNS, "copies")


def event_time_columns(valid: DataFrame) -> DataFrame:
    """How each distinct timestamp text of valid rows reads as event time.

    The text is parsed once per distinct value, after the aggregation.
    """
    out = valid.groupBy("timestamp").agg(M.rows().alias("row_count"))
    out = out.withColumn("event_ts", parse_event_ts("timestamp")).withColumn("event_date", utc_date("event_ts"))
    return out.select("timestamp", "event_ts", "event_date", "row_count").orderBy(*_asc("timestamp"))


def unparseable_timestamps(valid: DataFrame) -> DataFrame:
    """Valid rows whose test time cannot be read, per plant and text."""
    out = valid.groupBy("fab", "timestamp").agg(M.rows().alias("row_count"))
    out = out.where(parse_event_ts("timestamp").isNull())
    return out.select("fab", "timestamp", "row_count").orderBy(*_asc("fab", "timestamp"))


def unmatched_chip_types(valid: DataFrame, families: DataFrame) -> DataFrame:
    """Product codes of valid rows with no family, with their row counts.

    The valid rows are reduced to one row per code before the anti join, so
    the join only ever sees a handful of rows per task.
    """
    per_type = valid.groupBy("chip_type").agg(M.rows().alias("row_count"))
    known = families.select(F.col("chip_type").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    out = per_type.join(known, per_type["chip_type"] == known["_known"], "left_anti")
    return out.select("chip_type", "row_count").orderBy(*_asc("chip_type"))
