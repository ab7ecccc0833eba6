"""How a source database is reached.

A connector answers four requests for one database: read a whole table,
run a query inside the source, list the source catalog, and read a table as
several disjoint predicate ranges (one read task per range).

``JdbcConnector`` is the production path (MySQL, or any database Spark's JDBC
source can reach).  ``CatalogConnector`` reads a source registered as a Spark
catalog — for example a JDBC catalog (``spark.sql.catalog.<name>`` set to
Spark's ``JDBCTableCatalog``), which also pushes aggregates and limits into
the database.  ``FrameConnector`` serves tables that Spark can already read,
such as a replica exported to Parquet; it is also how pipelines are
exercised without a database server.

Filters applied to a connector's DataFrame are pushed into the source by
Catalyst: into the JDBC ``WHERE`` clause, or into the Parquet scan.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.config import quote_identifier


class SourceTableMissing(LookupError):
    """The requested table does not exist in the source database."""


@dataclass(frozen=True)
class Dialect:
    """Identifier quoting and catalog SQL of one database family."""

    name: str
    quote: str
    driver: str
    list_tables_sql: str  # {database} is replaced by a SQL string literal

    def quote_name(self, name: str) -> str:
        return quote_identifier(name, self.quote)

    def qualify(self, database: str, table: str) -> str:
        return f"{self.quote_name(database)}.{self.quote_name(table)}"

    def catalog_query(self, database: str) -> str:
        return self.list_tables_sql.format(database=self.string(database))

    def string(self, value: str) -> str:
        """A string literal; MySQL and Spark read a backslash as an escape, so it is doubled there."""
        return sql_string(value.replace("\\", "\\\\") if self.quote == "`" else value)


def sql_string(value: str) -> str:
    """A SQL string literal with single quotes doubled."""
    return "'" + value.replace("'", "''") + "'"


MYSQL = Dialect(
    name="mysql",
    quote="`",
    driver="com.mysql.cj.jdbc.Driver",
    list_tables_sql=(
        "SELECT table_name, table_type FROM information_schema.tables "
        "WHERE table_schema = {database}"
    ),
)

DERBY = Dialect(
    name="derby",
    quote='"',
    driver="org.apache.derby.jdbc.EmbeddedDriver",
    list_tables_sql=(
        "SELECT t.TABLENAME, CASE t.TABLETYPE WHEN 'T' THEN 'BASE TABLE' "
        "WHEN 'V' THEN 'VIEW' ELSE 'SYSTEM VIEW' END "
        "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON t.SCHEMAID = s.SCHEMAID "
        "WHERE s.SCHEMANAME = {database}"
    ),
)

# Spark SQL itself: backtick quoting; listing goes through the catalog API.
SPARK = Dialect(name="spark", quote="`", driver="", list_tables_sql="")

DIALECTS = {d.name: d for d in (MYSQL, DERBY, SPARK)}

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def table_references(sql: str) -> list[str]:
    """Names written as ``{table}`` placeholders in a source query."""
    return list(dict.fromkeys(_PLACEHOLDER.findall(sql)))


class Connector(ABC):
    """Access to the databases of one source server."""

    dialect: Dialect = MYSQL

    @abstractmethod
    def read_table(self, spark: SparkSession, database: str, table: str) -> DataFrame:
        """All rows and columns of one table, read lazily."""

    @abstractmethod
    def read_query(
        self, spark: SparkSession, database: str, sql: str, tables: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Run ``sql`` inside the source.

        Tables are written as ``{name}`` placeholders; the connector puts in
        the quoted, database-qualified name.  ``tables`` maps placeholders to
        table names that cannot be written as one, such as ``my table``.
        """

    @abstractmethod
    def list_tables(self, spark: SparkSession, database: str) -> DataFrame:
        """The source catalog of ``database``: ``table_name``, ``table_type``."""

    @abstractmethod
    def read_predicates(
        self, spark: SparkSession, database: str, table: str, predicates: list[str]
    ) -> DataFrame:
        """One read task per SQL predicate; the ranges must not overlap."""

    def read_parts(
        self, spark: SparkSession, database: str, table: str, predicates: list[str], part_column: str
    ) -> DataFrame:
        """The rows of each predicate in one task of its own, with the number of the predicate, from 1.

        The predicates must not overlap, and the source must filter the rows itself.
        """
        parts = [self.read_predicates(spark, database, table, [p]).coalesce(1) for p in predicates]
        return reduce(DataFrame.unionAll, [rows.withColumn(part_column, F.lit(i)) for i, rows in enumerate(parts, 1)])


@dataclass(frozen=True)
class JdbcConnector(Connector):
    """A database server reached over JDBC.

    ``fetchsize`` defaults to 10,000 rows.  Wall-clock ``DATETIME`` columns
    are read as ``timestamp_ntz`` so their values do not depend on the JVM
    time zone.  ``options`` pass through to Spark's JDBC source.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    dialect: Dialect = MYSQL
    fetchsize: int = 10000
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def jdbc_options(self, database: str | None = None) -> dict[str, str]:
        opts = {
            "url": self.url,
            "driver": self.dialect.driver,
            "fetchsize": str(self.fetchsize),
            "preferTimestampNTZ": "true",
        }
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if database is not None and self.dialect is MYSQL:
            opts["sessionInitStatement"] = f"USE {self.dialect.quote_name(database)}"
        opts.update({k: str(v) for k, v in self.options.items()})
        return opts

    def _reader(self, spark: SparkSession, database: str):
        return spark.read.format("jdbc").options(**self.jdbc_options(database))

    def read_table(self, spark, database, table):
        return self._reader(spark, database).option(
            "dbtable", self.dialect.qualify(database, table)
        ).load()

    def bind(self, database: str, sql: str, tables: Mapping[str, str] | None = None) -> str:
        refs = {name: self.dialect.qualify(database, (tables or {}).get(name, name)) for name in table_references(sql)}
        return _PLACEHOLDER.sub(lambda m: refs[m.group(1)], sql)

    def read_query(self, spark, database, sql, tables=None):
        return self._reader(spark, database).option("query", self.bind(database, sql, tables)).load()

    def list_tables(self, spark, database):
        found = self._reader(spark, database).option(
            "query", self.dialect.catalog_query(database)
        ).load()
        # Rename by position: servers differ in the case of catalog labels.
        return found.toDF("table_name", "table_type")

    def read_predicates(self, spark, database, table, predicates):
        opts = self.jdbc_options(database)
        url = opts.pop("url")
        return spark.read.jdbc(
            url, self.dialect.qualify(database, table), predicates=predicates, properties=opts
        )


def mysql_url(host: str, port: int | str, database: str, tls: bool = True) -> str:
    """JDBC URL of a MySQL-compatible server, requiring TLS by default."""
    url = f"jdbc:mysql://{host}:{port}/{database}"
    return url + ("?useSSL=true&requireSSL=true" if tls else "")


@dataclass(frozen=True)
class FrameConnector(Connector):
    """Tables served as Spark DataFrames.

    ``resolve(database, table)`` returns the table's DataFrame or ``None``
    when it does not exist; ``catalog`` has columns ``table_schema``,
    ``table_name`` and ``table_type`` (an ``information_schema.tables``).
    """

    resolve: Callable[[str, str], DataFrame | None] = field(repr=False)
    catalog: DataFrame | None = field(default=None, repr=False)
    dialect: Dialect = MYSQL

    def read_table(self, spark, database, table):
        df = self.resolve(database, table)
        if df is None:
            raise SourceTableMissing(f"{database}.{table}")
        return df

    def read_query(self, spark, database, sql, tables=None):
        frames = {name: self.read_table(spark, database, (tables or {}).get(name, name)) for name in table_references(sql)}
        return spark.sql(sql, **frames)

    def list_tables(self, spark, database):
        if self.catalog is None:
            raise SourceTableMissing(f"{database}: no catalog")
        return self.catalog.where(F.col("table_schema") == F.lit(database)).select(
            "table_name", "table_type"
        )

    def read_predicates(self, spark, database, table, predicates):
        # Each range is its own filtered scan (its own tasks), unioned without a shuffle.
        df = self.read_table(spark, database, table)
        parts = [df.where(F.expr(p)) for p in predicates]
        return reduce(DataFrame.unionAll, parts)

    def read_parts(self, spark, database, table, predicates, part_column):
        # Files cannot send a task only its own rows, so they are read once and every row goes to the task of its part.
        number = F.coalesce(*(F.when(F.expr(p), F.lit(i)) for i, p in enumerate(predicates, 1)))
        rows = self.read_table(spark, database, table).withColumn(part_column, number).where(F.col(part_column).isNotNull())
        return rows.repartitionById(len(predicates), F.col(part_column) - 1)


@dataclass(frozen=True)
class CatalogConnector(Connector):
    """Databases of a Spark catalog, addressed as ``catalog.database.table``.

    Discovery lists the catalog's tables and marks views, so they are left
    out like views of a JDBC source.  Each predicate range is its own scan,
    which a JDBC catalog runs as its own query.
    """

    catalog: str = "spark_catalog"
    dialect: Dialect = SPARK

    def qualified(self, database: str, table: str) -> str:
        q = self.dialect.quote_name
        return f"{q(self.catalog)}.{q(database)}.{q(table)}"

    def read_table(self, spark, database, table):
        if not spark.catalog.tableExists(self.qualified(database, table)):
            raise SourceTableMissing(f"{database}.{table}")
        return spark.table(self.qualified(database, table))

    def read_query(self, spark, database, sql, tables=None):
        refs = {name: self.qualified(database, (tables or {}).get(name, name)) for name in table_references(sql)}
        return spark.sql(_PLACEHOLDER.sub(lambda m: refs[m.group(1)], sql))

    def list_tables(self, spark, database):
        q = self.dialect.quote_name
        listed = [
            (t.name, "VIEW" if (t.tableType or "").upper() == "VIEW" or t.isTemporary else "BASE TABLE")
            for t in spark.catalog.listTables(f"{q(self.catalog)}.{q(database)}")
        ]
        return spark.createDataFrame(listed, "table_name string, table_type string")

    def read_predicates(self, spark, database, table, predicates):
        df = self.read_table(spark, database, table)
        return reduce(DataFrame.unionAll, [df.where(F.expr(p)) for p in predicates])
