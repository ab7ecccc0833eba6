"""Command-line entry point for one schema's extraction, as a scheduler starts it.

    python -m lakeferry.cli --JOB_NAME nightly --SOURCE_SCHEMA tenant_07 \\
        --SOURCE_HOST db-7.internal --SOURCE_PORT 3306 --SOURCE_DB app07_prod \\
        --SECRET_REF /run/secrets/tenant_07.json --TARGET_BUCKET s3a://lake \\
        --TARGET_PREFIX tenant_07 --TARGET_FORMAT parquet --TABLES_TO_EXTRACT ""

(or ``spark-submit lakeferry/cli.py ...`` with the package on the Python
path).  With ``--PROJECT lake --ENVIRONMENT prod`` the job also publishes every landed table in the
catalog database of its schema; the definitions outlast the job where the session has a lasting catalog
(``spark.sql.catalogImplementation=hive``).  ``SECRET_REF`` names a JSON file holding ``username`` and ``password`` (for
example a mounted secret); credentials never appear in arguments, logs or
the manifest.  The manifest is printed as JSON lines and the exit code is 1
when any table failed.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from lakeferry.config import ConfigError
from lakeferry.plans.extract import CATALOG_ARGUMENTS, JOB_ARGUMENTS, run_job_from_arguments
from lakeferry.sources.connectors import JdbcConnector, mysql_url


def parse_argv(argv: Sequence[str]) -> dict[str, str]:
    """``--NAME value`` pairs; values may be empty strings."""
    args: dict[str, str] = {}
    i = 0
    while i < len(argv):
        key = argv[i]
        if not key.startswith("--") or i + 1 >= len(argv):
            raise ConfigError(f"expected --NAME value, got {key!r}")
        args[key[2:]] = argv[i + 1]
        i += 2
    unknown = sorted(set(args) - set(JOB_ARGUMENTS + CATALOG_ARGUMENTS))
    if unknown:
        raise ConfigError(f"unknown job arguments: {unknown}")
    return args


def read_secret(path: str) -> tuple[str, str]:
    with open(path, encoding="utf-8") as fh:
        secret = json.load(fh)
    return secret["username"], secret["password"]


def jdbc_connect(parsed: dict[str, object]):
    user, password = read_secret(str(parsed["secret_ref"]))
    url = mysql_url(str(parsed["host"]), str(parsed["port"]), str(parsed["database"]))
    return JdbcConnector(url, user, password), user, password


def main(argv: Sequence[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    args = parse_argv(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(args.get("JOB_NAME", "lakeferry")).getOrCreate()
    results = run_job_from_arguments(spark, args, jdbc_connect)
    for r in results:
        print(json.dumps({
            "source_schema": r.source_schema, "source_table": r.source_table, "path": r.path,
            "format": r.format, "row_count": r.row_count, "status": r.status, "error": r.error,
            "published_as": r.published_as,
        }))
    return 1 if any(r.status != "ok" for r in results) else 0


if __name__ == "__main__":
    raise SystemExit(main())
