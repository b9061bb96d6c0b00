"""Stored tables whose changes appear in one step.

Every change writes its rows as a new run, in a folder of its own, and then one
small file that lists the partitions of all runs that now make up the table.
Readers take the newest list, so they see the table before the change or after
it, also when the change stops halfway.  Files are never changed: appending adds
a run, and rewriting some partitions replaces just those in the list.  What
older lists name stays on disk until the table's owner removes it.  One job may
change a table at a time; a second one fails instead of undoing the first.

A list also keeps notes, such as which landing days are in the table, which
therefore always match its rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yieldlens.sources.storage import _fs_and_path, partition_folders

_LISTS = "_versions"
_NULL = "__HIVE_DEFAULT_PARTITION__"
# Partitions named in one statement when a table gets a name.
_PARTITIONS_AT_ONCE = 500


class ConcurrentChangeError(RuntimeError):
    """Another job changed the table in the meantime."""


@dataclass(frozen=True)
class Version:
    """Live partition folders per run; `replaced` names the runs that have lost
    a partition to a later run."""

    number: int = 0
    runs: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def partitions(self) -> dict[str, set[str]]:
        """The runs that each partition has rows of."""
        out: dict[str, set[str]] = {}
        for run, parts in self.runs.items():
            for part in parts:
                out.setdefault(part, set()).add(run)
        return out


@dataclass
class StoredTable:
    spark: SparkSession
    path: str
    schema: T.StructType
    partition_by: list[str]
    file_format: str = "parquet"

    def __post_init__(self):
        self.path = self.path.rstrip("/")

    def version(self, number: int | None = None) -> Version:
        """The newest version, or an earlier one; number 0 holds nothing."""
        fs, folder = _fs_and_path(self.spark, f"{self.path}/{_LISTS}")
        if number is None:
            names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            number = max((int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith(("_", "."))), default=0)
        if not number:
            return Version()
        stream = fs.open(_fs_and_path(self.spark, self._list(number))[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(number, **json.loads(text))

    def _list(self, number: int) -> str:
        return f"{self.path}/{_LISTS}/{number:012d}.json"

    def read(self, version: Version | None = None, partitions: Iterable[str] | None = None, runs: Iterable[str] | None = None) -> DataFrame:
        """The table's rows; with `partitions` or `runs` only those.  A folder
        without lists, as a stream writes it, is read whole."""
        version = version or self.version()
        columns = self.schema.fieldNames()
        reader = self.spark.read.format(self.file_format)
        if not version.number:
            return reader.schema(self.schema).load(self.path).select(*columns)
        paths, some = [], None if partitions is None else set(partitions)
        for run, parts in version.runs.items():
            if runs is not None and run not in runs:
                continue
            if some is None and run not in version.replaced:
                paths.append(f"{self.path}/run={run}")
            else:
                paths += [f"{self.path}/run={run}/{p}" for p in parts if some is None or p in some]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema.fields, T.StructField("run", T.StringType())])
        return reader.schema(schema).option("basePath", self.path).load(paths).select(*columns)

    def write_run(self, rows: DataFrame, rebalance: bool = True) -> tuple[str, list[str]]:
        """Write rows as a run that readers don't see yet; its partitions."""
        run = uuid.uuid4().hex[:12]
        folder = f"{self.path}/run={run}"
        rows = rows.hint("rebalance", *self.partition_by) if rebalance else rows
        writer = rows.write.format(self.file_format).partitionBy(*self.partition_by)
        options = {"compression": "snappy"} if self.file_format == "parquet" else {"ignoreNullFields": "true"}
        writer.options(**options).save(folder)
        return run, partition_folders(self.spark, folder, len(self.partition_by))

    def publish(self, before: Version, run: tuple[str, list[str]] | None, drop: Iterable[str] | None = (), notes: dict | None = None) -> Version:
        """Make the version that follows `before`: without the partitions `drop`
        (all if None), with those of `run`."""
        drop = set(before.partitions()) if drop is None else set(drop)
        runs = {r: [p for p in parts if p not in drop] for r, parts in before.runs.items()}
        replaced = {r for r, parts in runs.items() if len(parts) < len(before.runs[r])} | set(before.replaced)
        if run:
            runs[run[0]] = run[1]
        runs = {r: parts for r, parts in runs.items() if parts}
        after = Version(before.number + 1, runs, sorted(replaced & runs.keys()), before.notes | (notes or {}))
        text = json.dumps({"runs": after.runs, "replaced": after.replaced, "notes": after.notes})
        fs, target = _fs_and_path(self.spark, self._list(after.number))
        _, draft = _fs_and_path(self.spark, f"{self.path}/{_LISTS}/_draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(text.encode()))
        out.close()
        if fs.exists(target) or not fs.rename(draft, target):
            raise ConcurrentChangeError(f"{self.path} was changed by another job")
        return after

    def append(self, rows: DataFrame, notes: dict | None = None) -> Version:
        before = self.version()
        return self.publish(before, self.write_run(rows), notes=notes)

    def replace(self, rows: DataFrame, notes: dict | None = None) -> Version:
        """Take `rows` for all earlier ones.  Their notes go too."""
        before = self.version()
        return self.publish(Version(before.number, before.runs, before.replaced), self.write_run(rows), None, notes)

    def partitions_with(self, condition: Column, version: Version | None = None) -> set[str]:
        """The partitions that hold a row meeting the condition."""
        version = version or self.version()
        if not version.runs:
            return set()
        rows = self.read(version).where(condition).select(F.regexp_extract("_metadata.file_path", r"/run=[^/]+/(.*)/[^/]+$", 1).alias("part"))
        return {unquote(r.part) for r in rows.distinct().collect()}

    def rewrite(self, condition: Column, change: Callable[[DataFrame], DataFrame] | None = None, more: DataFrame | None = None, notes: dict | None = None) -> Version:
        """Put `change` of the rows that meet the condition in their place (no
        `change`: drop them) and add the rows `more`.  Only partitions with such
        rows are written anew; without any, and without `more` or new notes,
        nothing changes."""
        before = self.version()
        parts = self.partitions_with(condition, before)
        if not parts and more is None and not notes:
            return before
        rows = [] if more is None else [more]
        if parts:
            old, hit = self.read(before, parts), F.coalesce(condition, F.lit(False))
            rows += [old.where(~hit)] + ([change(old.where(hit))] if change else [])
        run = None
        if rows:
            first, *rest = rows
            for other in rest:
                first = first.unionByName(other)
            run = self.write_run(first)
        return self.publish(before, run, parts, notes)

    def register(self, name: str) -> DataFrame:
        """Let queries read the present version as `name`.

        The name is a view over a catalog table of this version's partitions.
        Replacing the view is one step, and the table behind the version before
        stays for queries that have started on it.
        """
        version, spark = self.version(), self.spark
        stem = f"{name}__version_"
        table = f"{stem}{version.number}_{uuid.uuid4().hex[:8]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(
            f"CREATE TABLE {table} ({columns}, run string) USING {self.file_format} "
            f"PARTITIONED BY (run, {', '.join(self.partition_by)}) LOCATION '{_quoted(self.path)}'"
        )
        specs = [self._spec(run, part) for run, parts in version.runs.items() for part in parts]
        for start in range(0, len(specs), _PARTITIONS_AT_ONCE):
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(specs[start : start + _PARTITIONS_AT_ONCE])}")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(f'`{f.name}`' for f in self.schema.fields)} FROM {table}")
        older = sorted((t.name for t in spark.catalog.listTables(pattern=f"{stem}*")), key=lambda t: int(t[len(stem) :].split("_")[0]))
        for old in [t for t in older if t != table.lower()][:-1]:
            spark.sql(f"DROP TABLE IF EXISTS {old}")
        return spark.table(name)

    def values_of(self, part: str) -> tuple[str | None, ...]:
        """The text of a partition folder's column values."""
        values = [unquote(piece.split("=", 1)[1]) for piece in part.split("/")]
        return tuple(None if v == _NULL else v for v in values)

    def _spec(self, run: str, part: str) -> str:
        values = zip(self.partition_by, self.values_of(part))
        spec = ", ".join(f"{k} = " + ("null" if v is None else f"'{_quoted(v)}'") for k, v in values)
        return f"PARTITION (run = '{run}', {spec}) LOCATION '{_quoted(f'{self.path}/run={run}/{part}')}'"


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def changed_partitions(before: Version, after: Version) -> set[str]:
    """The partitions that two versions take from different runs."""
    old, new = before.partitions(), after.partitions()
    return {p for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
