"""Validation of raw test events: flags, the valid rows and the rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.quality import check_columns, filter_predicate
from yieldlens.schema import RAW_COLUMNS
from yieldlens.sources.tables import bounded_values

FLAG_NAMES = ["has_event_id", "chip_id_ok", "has_measurement", "measurement_ok", "fab_ok"]


class FabDomain:
    """The plant codes that validation accepts.

    A short list is inlined as an IN predicate, which Spark pushes into the
    Parquet scan.  A list longer than the inline bound is checked with a
    left-semi style join instead, so nothing unbounded is sent to the driver.
    """

    def __init__(self, fab_codes: DataFrame, values: list[str] | None = None):
        self.fab_codes = fab_codes.select("fab")
        self.values = values if values is not None else bounded_values(self.fab_codes, "fab")

    def flag(self, df: DataFrame, name: str = "fab_ok") -> DataFrame:
        if self.values is not None:
            return df.withColumn(name, check_columns(self.values)["fab_ok"])
        known = self.fab_codes.where(F.col("fab").isNotNull()).distinct().select(
            F.col("fab").alias("_known_fab"), F.lit(True).alias("_fab_hit")
        )
        out = df.join(known, df["fab"] == known["_known_fab"], "left")
        return out.withColumn(name, F.coalesce(F.col("_fab_hit"), F.lit(False))).drop(
            "_known_fab", "_fab_hit"
        )


def with_flags(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Add the five check flags and `valid`; none of them is ever NULL."""
    checks = check_columns([])
    out = raw.withColumns({k: v for k, v in checks.items() if k != "fab_ok"})
    out = fabs.flag(out)
    valid = F.col(FLAG_NAMES[0])
    for name in FLAG_NAMES[1:]:
        valid = valid & F.col(name)
    return out.withColumn("valid", valid)


def with_valid(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Add only the combined `valid` flag."""
    return with_flags(raw, fabs).drop(*FLAG_NAMES)


def validate(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Rows passing all five checks, duplicates kept, columns unchanged.

    With an inlined plant list the whole predicate is a plain filter, so the
    NULL, range and IN parts are pushed down to the scan.
    """
    if fabs.values is not None:
        return raw.where(filter_predicate(fabs.values))
    return with_valid(raw, fabs).where("valid").drop("valid")


def invalid_rows(raw: DataFrame, fabs: FabDomain) -> DataFrame:
    """Rows failing any check, each occurrence kept."""
    return with_valid(raw, fabs).where(~F.col("valid")).drop("valid")


def rejects(raw: DataFrame, fabs: FabDomain, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Distinct rows failing any check, all columns compared.

    Spark's distinct treats NULL as equal to NULL and NaN as equal to NaN.
    The aggregation is partial on the map side, so identical rejects collapse
    before the shuffle.
    """
    return invalid_rows(raw, fabs).select(*columns).distinct()


def row_copies(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS, name: str = "copies") -> DataFrame:
    """One row per distinct row over `columns`, with its number of copies."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))
