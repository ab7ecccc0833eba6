"""Sources, targets and the naming rules every extraction follows.

A source schema has two names: the logical ``name`` that goes into lineage
columns, output paths and catalog databases, and the physical ``database``
that goes into SQL.  Credentials travel with the source but never appear in
``repr``, manifests or logs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, Any

if TYPE_CHECKING:
    from lakeferry.sources.connectors import Connector

FORMATS = ("parquet", "csv")

# Characters removed around each table-list entry (ASCII white space).
_BLANKS = " \t\n\r\f\v"


class ConfigError(ValueError):
    """A schema, table name or job argument that cannot be used."""


@dataclass(frozen=True)
class Source:
    """One source schema: where its tables are read from and what to copy.

    ``tables`` empty means every base table, found by discovery.  ``format``
    overrides the target's landing format for this schema.  ``splits`` maps
    a table to ``(split column, number of ranges)`` so large tables are read
    in parallel ranges, one read task (and connection) per range; several split
    columns divide the rows of frequent values too.
    """

    name: str
    database: str
    connector: Connector = field(repr=False)
    tables: tuple[str, ...] = ()
    host: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    format: str | None = None
    splits: Mapping[str, tuple[str | tuple[str, ...], int]] = field(default_factory=dict, repr=False, hash=False, compare=False)

    def table_list(self) -> list[str]:
        return clean_table_list(self.tables)


@dataclass(frozen=True)
class Target:
    """Root of the lake and the default landing format.

    ``options`` pass through to the writer (for example ``compression`` or
    ``maxRecordsPerFile``).  ``faithful_csv`` selects the CSV options that keep
    every value (see ``operators.sinks``).
    """

    root: str
    format: str = "parquet"
    options: dict[str, Any] = field(default_factory=dict)
    faithful_csv: bool = True

    def path(self, schema_name: str, table: str) -> str:
        check_name(schema_name, "schema name")
        check_name(table, "table name")
        return f"{self.root.rstrip('/')}/{schema_name}/{table}"

    def with_format(self, fmt: str | None) -> Target:
        if fmt is None:
            return self
        return Target(self.root, normalize_format(fmt), self.options, self.faithful_csv)


def clean_table_list(items: Iterable[str] | str | None) -> list[str]:
    """Split entries on commas, trim them, drop blanks and later repeats.

    Case is kept, so ``Ledger`` and ``ledger`` are different tables.  An
    empty result means "every base table".
    """
    if items is None:
        return []
    if isinstance(items, str):
        items = [items]
    seen: dict[str, None] = {}
    for item in items:
        if item is None:
            continue
        for piece in item.split(","):
            name = piece.strip(_BLANKS)
            if name and name not in seen:
                seen[name] = None
    return list(seen)


def is_safe_name(name: str | None) -> bool:
    """A name may be used in a path and in SQL once quoted."""
    return bool(name) and name not in (".", "..") and "/" not in name


def check_name(name: str | None, what: str = "name") -> str:
    if not is_safe_name(name):
        raise ConfigError(f"unsafe {what}: {name!r}")
    return name


def quote_identifier(name: str, quote: str = "`") -> str:
    """Quote an identifier, doubling the quote character inside it."""
    return quote + name.replace(quote, quote + quote) + quote


def normalize_format(fmt: str | None) -> str:
    """``parquet`` or ``csv`` in any case; surrounding spaces are invalid."""
    value = (fmt or "").lower()
    if value not in FORMATS:
        raise ConfigError(f"unsupported target format: {fmt!r}")
    return value


def catalog_database_name(project: str, environment: str, schema_name: str) -> str:
    """Catalog database for a schema: ``<project>_<environment>_<name>``.

    Lower case, with every hyphen replaced, so the session catalog accepts it.
    """
    return f"{project}_{environment}_{schema_name}".lower().replace("-", "_")


def check_fleet(
    sources: Iterable[Source], declared_names: Iterable[str] | None = None, unique: bool = True
) -> dict[str, str]:
    """Reasons why schemas cannot run, keyed by schema name.

    A name declared more than once (among ``declared_names``, by default the
    sources themselves, enabled or not), an unsupported format or missing
    credentials stop that schema before any table; the others still run.
    """
    sources = list(sources)
    counts: dict[str, int] = {}
    for name in declared_names if declared_names is not None else (s.name for s in sources):
        counts[name] = counts.get(name, 0) + 1
    problems: dict[str, str] = {}
    for s in sources:
        reasons = []
        if unique and counts.get(s.name, 0) > 1:
            reasons.append("schema name declared more than once")
        if not is_safe_name(s.name):
            reasons.append("unsafe schema name")
        if s.format is not None and (s.format or "").lower() not in FORMATS:
            reasons.append("unsupported target format")
        if s.password is None:
            reasons.append("no credentials")
        if reasons:
            problems[s.name] = "; ".join(reasons)
    return problems
