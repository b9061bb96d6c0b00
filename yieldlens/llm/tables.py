"""Column and storage helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a new folder under the cluster's shared folder and read
    it back: later steps start from files that outlive any executor."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def other_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns of `df` that don't clash with `names` (case-blind, as
    Spark resolves names)."""
    taken = {n.lower() for n in names}
    return [df[f"`{c}`"] for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, base: str) -> str:
    """A column name that `df` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def id_remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo `modulus`; a missing id counts
    as empty text.  Splits rows into folds that any job can repeat."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % modulus
