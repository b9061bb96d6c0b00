"""Upkeep of the stored tables: merge small files, take dead letters back in,
correct product data, and withdraw tests.

Each change rewrites only the partitions it touches and appears in one step.
Where a job changes two tables, the second notes the version of the first that
it has dealt with, so a job that stopped in between can run again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yieldlens.operators.enrich import curated_rows
from yieldlens.operators.validate import FabDomain, with_valid
from yieldlens.plans.curation import tests_between
from yieldlens.schema import RAW_COLUMNS
from yieldlens.sources.versions import StoredTable


def files_per_partition(table: StoredTable) -> DataFrame:
    """Rows and data files of each partition, as readers see them."""
    files = F.count_distinct("_metadata.file_path").alias("files")
    return table.read().groupBy(*table.partition_by).agg(F.count(F.lit(1)).alias("row_count"), files)


def compact(table: StoredTable, rows_per_file: int = 1_000_000) -> int:
    """Merge the files of partitions that have more than 1 + 2 * rows /
    `rows_per_file` of them; returns how many partitions were merged.  Other
    partitions are left alone, so a second run writes nothing."""
    before = table.version()
    limit = 1 + F.floor(2 * F.col("row_count") / rows_per_file)
    crowded = files_per_partition(table).where(F.col("files") > limit)
    # One row per partition: a bounded list, as the version itself lists them.
    sizes = crowded.select(*table.partition_by, F.ceil(F.col("row_count") / rows_per_file).alias("_files")).collect()
    if not sizes:
        return 0
    sizes = table.spark.createDataFrame(sizes, crowded.select(*table.partition_by, F.lit(0).cast("long").alias("_files")).schema)
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in table.partition_by]
    rows = table.read(before).alias("t").join(F.broadcast(sizes.alias("s")), same).select("t.*", "_files")
    # Equal rows may share a file; the id and reading spread all others.
    rows = rows.withColumn("_file", F.pmod(F.xxhash64(*table.schema.fieldNames()), F.col("_files")))
    parts = _partitions_of(table, before, sizes)
    merged = rows.repartition(*table.partition_by, "_file").drop("_files", "_file")
    table.publish(before, table.write_run(merged, rebalance=False), parts)
    return len(parts)


def _partitions_of(table: StoredTable, version, values: DataFrame) -> set[str]:
    wanted = {tuple(None if v is None else str(v) for v in r[: len(table.partition_by)]) for r in values.collect()}
    return {part for part in version.partitions() if table.values_of(part) in wanted}


def replay_dead_letters(dead_letters: StoredTable, curated: StoredTable, families: DataFrame, fabs: FabDomain) -> DataFrame:
    """Move dead letters that pass the checks for `fabs` into the curated table
    and return the curated rows they became.

    Equal dead letters, also of several runs, count as one.  The others stay
    where they are.  A replay that stopped after adding its rows only takes the
    letters out when it runs again.
    """
    letters, before = dead_letters.version(), curated.version()
    if not letters.runs:
        return curated.read(runs=[])
    passing = with_valid(dead_letters.read(letters).select(*RAW_COLUMNS), fabs).where("valid").drop("valid").distinct()
    run = None
    if before.notes.get("replayed", {}).get("letters") == letters.number:
        run = before.notes["replayed"]["run"]
    elif not passing.isEmpty():
        written = curated.write_run(curated_rows(passing, families))
        run = written[0]
        curated.publish(before, written, notes={"replayed": {"letters": letters.number, "run": run}})
    if run:
        ids = with_valid(dead_letters.read(letters), fabs)
        parts = {f"landed={r.landed}" for r in ids.where("valid").select("landed").distinct().collect()}
        left = with_valid(dead_letters.read(letters, parts), fabs).where(~F.col("valid")).drop("valid")
        dead_letters.publish(letters, dead_letters.write_run(left), parts)
    return curated.read(runs=[run] if run else [])


def backfill_families(curated: StoredTable, products: DataFrame) -> None:
    """Give the stored tests of some products (`chip_type`, `family`,
    `launch_year`) the family and launch year stated there.  Fails before any
    write when a product is given twice."""
    rows = products.select("chip_type", "family", "launch_year").collect()
    given = {r.chip_type: (r.family, r.launch_year) for r in rows if r.chip_type is not None}
    if len(given) < len(rows):
        raise ValueError("each product must be given once")
    if not given:
        return
    stated = [F.create_map(*[F.lit(x) for code, new in given.items() for x in (code, new[i])])[F.col("chip_type")] for i in (0, 1)]
    differs = ~(F.col("family").eqNullSafe(stated[0]) & F.col("launch_year").eqNullSafe(stated[1]))
    columns = curated.schema.fieldNames()
    filled = lambda hit: hit.withColumns({"family": stated[0], "launch_year": stated[1]}).select(*columns)
    curated.rewrite(F.col("chip_type").isin(list(given)) & differs, filled)


def withdraw_tests(curated: StoredTable, withdrawn: StoredTable, fab: str, test_type: str, first: date, last: date) -> None:
    """Take a plant's tests of one kind and period out of the curated table and
    keep them in `withdrawn`.  The curated table remembers the withdrawal, so
    curating the same raw events again leaves those tests out.  They are kept
    once, also when a run that stopped halfway is repeated."""
    before, kept = curated.version(), withdrawn.version()
    order = {"fab": fab, "test_type": test_type, "first": first.isoformat(), "last": last.isoformat()}
    condition = tests_between(**order)
    if kept.notes.get("curated") != before.number and curated.partitions_with(condition, before):
        run = withdrawn.write_run(curated.read(before).where(condition))
        withdrawn.publish(kept, run, notes={"curated": before.number})
    known = before.notes.get("withdrawn", [])
    curated.rewrite(condition, notes=None if order in known else {"withdrawn": [*known, order]})
