"""Writing landed tables: Parquet or CSV snapshots, counted in the same pass.

``faithful`` CSV keeps every value a plain CSV export would alter: quotes are
doubled as RFC 4180 asks, NULL is written as ``\\N`` so it stays distinct from
the empty string, white space is not trimmed and timestamps keep their
microseconds.  The one value it cannot keep is the literal text ``\\N``, which
reads back as NULL.  CSV cannot hold binary values: a landed table keeps them as
base64 text, and its schema beside the rows (``_schema.json``) tells readers which
columns to turn back.  Nested columns are refused; land those tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeferry import storage
from lakeferry.config import Target, normalize_format

NULL_TOKEN = "\\N"
SCHEMA_FILE = "_schema.json"

# Writer options of faithful CSV.
CSV_FAITHFUL_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

# Reader options that undo the faithful writer.
CSV_FAITHFUL_READ = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def csv_unsupported_columns(schema: T.StructType) -> list[str]:
    """Columns CSV cannot hold: binary, arrays, maps and structs."""
    bad = (T.BinaryType, T.ArrayType, T.MapType, T.StructType)
    return [f.name for f in schema.fields if isinstance(f.dataType, bad)]


def encode_binary(df: DataFrame) -> DataFrame:
    """Binary columns as base64 text, in place."""
    return df.withColumns({f.name: F.base64(F.col(f"`{f.name}`")) for f in df.schema if isinstance(f.dataType, T.BinaryType)})


def stored_as_text(schema: T.StructType) -> T.StructType:
    """The schema of the CSV files of a table: binary columns are text there."""
    return T.StructType(
        [
            T.StructField(f.name, T.StringType(), f.nullable, {"comment": "base64"}) if isinstance(f.dataType, T.BinaryType) else f
            for f in schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Replace the directory at ``path`` with ``df`` as Parquet."""
    df.write.mode("overwrite").options(**(options or {})).parquet(path)


def write_csv(
    df: DataFrame, path: str, faithful: bool = True, options: dict | None = None
) -> None:
    """Replace the directory at ``path`` with ``df`` as CSV with a header row.

    ``faithful=False`` gives Spark's defaults (header only), which trim white
    space, cut timestamps to milliseconds and read empty strings as NULL.
    """
    bad = csv_unsupported_columns(df.schema)
    if bad:
        raise ValueError(f"CSV cannot hold binary or nested columns: {bad}")
    opts = dict(CSV_FAITHFUL_WRITE) if faithful else {"header": "true"}
    opts.update(options or {})
    df.write.mode("overwrite").options(**opts).csv(path)


def write_snapshot(df: DataFrame, path: str, target: Target) -> None:
    """Overwrite ``path`` in the target's format; CSV gets its schema beside the rows."""
    fmt = normalize_format(target.format)
    if fmt == "parquet":
        write_parquet(df, path, target.options)
    else:
        write_csv(encode_binary(df), path, target.faithful_csv, target.options)
        storage.write_text(df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.json())


def counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row count that is filled in by the next action on ``df``.

    The count is taken while the rows stream into the writer, so the source is
    scanned once and the count equals the rows written.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def land(df: DataFrame, target: Target, schema_name: str, table: str) -> tuple[str, int]:
    """Write ``df`` to ``<root>/<schema name>/<table>`` and return (path, rows).

    Only that table's directory is replaced; other tables stay untouched.
    """
    path = target.path(schema_name, table)
    observed, obs = counted(df)
    write_snapshot(observed, path, target)
    return path, int(obs.get["rows"])
