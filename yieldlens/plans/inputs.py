"""The input tables of one data folder, with the derived valid and curated
rows built lazily on top of them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from yieldlens.operators.enrich import curated_rows
from yieldlens.operators.validate import FabDomain, validate
from yieldlens.sources import tables


class Inputs:
    """Raw events, landing lines and the two lookups of a data folder.

    `curated` is the curated table as the curation job would write it,
    derived on the fly; reports run on it unchanged when it is read back
    from storage instead.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def raw(self) -> DataFrame:
        return tables.read_test_events(self.spark, self.data_dir)

    @cached_property
    def landing_lines(self) -> DataFrame:
        return tables.read_landing_lines(self.spark, self.data_dir)

    @cached_property
    def families(self) -> DataFrame:
        return tables.read_chip_families(self.spark, self.data_dir)

    @cached_property
    def fab_codes(self) -> DataFrame:
        return tables.read_fab_codes(self.spark, self.data_dir)

    @cached_property
    def fabs(self) -> FabDomain:
        rows = tables.lookup_rows(self.spark, tables.table_path(self.data_dir, "fab_codes"), ["fab"])
        if rows is None:
            return FabDomain(self.fab_codes)
        return FabDomain(self.fab_codes, sorted({r.fab for r in rows if r.fab is not None}))

    @cached_property
    def valid(self) -> DataFrame:
        return validate(self.raw, self.fabs)

    @cached_property
    def curated(self) -> DataFrame:
        return curated_rows(self.valid, self.families)
