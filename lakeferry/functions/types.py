"""The lake type a MySQL column lands as, from its full ``column_type``.

This follows Spark's MySQL JDBC mapping: small unsigned integers widen to
the next signed type, ``bigint unsigned`` becomes ``decimal(20,0)`` so values
above 2^63 survive, ``tinyint(1)`` and ``bit(1)`` are booleans, ``datetime``
is wall-clock (``timestamp_ntz``) and ``timestamp`` an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lake_type(column_type: Column) -> Column:
    """Spark type name (as in ``simpleString``) for a MySQL column type; NULL if unknown."""
    ct = F.lower(F.trim(column_type))
    unsigned = ct.contains("unsigned")
    base = F.regexp_extract(ct, r"^([a-z]+)", 1)
    size = F.regexp_extract(ct, r"^[a-z]+\((\d+)", 1)
    p = F.regexp_extract(ct, r"^(?:decimal|numeric|dec|fixed)\((\d+)", 1).try_cast("int")
    s = F.coalesce(F.regexp_extract(ct, r"^(?:decimal|numeric|dec|fixed)\(\d+\s*,\s*(\d+)", 1).try_cast("int"), F.lit(0))
    decimal = F.when(
        p.isNull(), F.lit("decimal(10,0)")
    ).otherwise(F.format_string("decimal(%d,%d)", F.least(p, F.lit(38)), s))
    return (
        F.when(base.isin("tinyint", "bit") & (size == "1") & ~unsigned, "boolean")
        .when((base == "bit") & (size == "1"), "boolean")
        .when((base == "tinyint") & ~unsigned, "tinyint")
        .when(base == "tinyint", "smallint")
        .when((base == "smallint") & ~unsigned, "smallint")
        .when(base == "smallint", "int")
        .when(base == "mediumint", "int")
        .when(base.isin("int", "integer") & ~unsigned, "int")
        .when(base.isin("int", "integer"), "bigint")
        .when((base == "bigint") & ~unsigned, "bigint")
        .when(base == "bigint", "decimal(20,0)")
        .when(base == "float", "float")
        .when(base.isin("double", "real"), "double")
        .when(base.isin("decimal", "numeric", "dec", "fixed"), decimal)
        .when(
            base.isin("char", "varchar", "tinytext", "text", "mediumtext", "longtext", "enum", "set", "json"),
            "string",
        )
        .when(base == "bit", "binary")
        .when(base.isin("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"), "binary")
        .when(base.isin("date", "year"), "date")
        .when(base == "datetime", "timestamp_ntz")
        .when(base.isin("timestamp", "time"), "timestamp")
    )
