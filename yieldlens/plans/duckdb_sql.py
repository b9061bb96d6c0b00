"""DuckDB statements that state what the jobs return, used to test them.

Each statement reads the input tables as views named test_events,
landing_lines, chip_families and fab_codes.  Statements over curated rows
start from the shared curated-rows definition.
"""

from __future__ import annotations

from importlib import resources

_SQL_DIR = resources.files("yieldlens.plans") / "sql"

# Statements written against the curated rows rather than the raw tables.
_ON_PREFIX = "-- on: "
# Shared definitions that other statements start from.
_BASES = ("curated_rows", "raw_flags")


def _load(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The full DuckDB statement for a job."""
    body = _load(name)
    if body.startswith(_ON_PREFIX):
        base = body.splitlines()[0][len(_ON_PREFIX):].strip()
        return _load(base).rstrip().rstrip(";") + "\n" + body
    return body


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in _SQL_DIR.iterdir() if p.name.endswith(".sql") and p.name[:-4] not in _BASES
    )


class _Statements(dict):
    def __init__(self):
        super().__init__((n, statement(n)) for n in names())


DUCKDB_SQL = _Statements()
