"""Naming rules, table lists and connector options (no Spark needed)."""

from __future__ import annotations

import pytest

from lakeferry.config import (
    ConfigError,
    Source,
    Target,
    check_fleet,
    clean_table_list,
    is_safe_name,
    normalize_format,
    quote_identifier,
)
from lakeferry.sources.connectors import DERBY, MYSQL, FrameConnector, JdbcConnector, mysql_url, table_references
from lakeferry.sources.reading import boundary_predicates, equal_width_bounds, range_predicates


def test_table_list_is_split_trimmed_and_deduplicated():
    assert clean_table_list([" ledger , ", "", "accounts,ledger", " "]) == ["ledger", "accounts"]
    assert clean_table_list([" , "]) == []
    assert clean_table_list(None) == []
    assert clean_table_list(["Ledger", "ledger"]) == ["Ledger", "ledger"]
    assert clean_table_list(" ledger, ,accounts,ledger ") == ["ledger", "accounts"]


@pytest.mark.parametrize("name,ok", [("orders", True), ("my table", True), ("", False), (".", False), ("..", False), ("a/b", False), ("o'brien", True)])
def test_safe_names(name, ok):
    assert is_safe_name(name) is ok


def test_quoting_doubles_the_quote():
    assert quote_identifier("order") == "`order`"
    assert quote_identifier("`tick`") == "```tick```"
    assert MYSQL.qualify("app", "my table") == "`app`.`my table`"
    assert DERBY.qualify("APP", 'a"b') == '"APP"."a""b"'


def test_formats_ignore_case_but_not_spaces():
    assert normalize_format("PARQUET") == "parquet"
    assert normalize_format("Csv") == "csv"
    for bad in ("Csv ", "json", None, ""):
        with pytest.raises(ConfigError):
            normalize_format(bad)


def test_fleet_check_reports_each_problem():
    conn = FrameConnector(lambda db, t: None)
    fleet = [
        Source("a", "db_a", conn, password="x"),
        Source("b", "db_b", conn, password="x"),
        Source("b", "db_b2", conn, password="x"),
        Source("c", "db_c", conn, password=None),
        Source("d", "db_d", conn, password="x", format="json"),
    ]
    problems = check_fleet(fleet)
    assert set(problems) == {"b", "c", "d"}
    assert "more than once" in problems["b"]
    assert check_fleet(fleet, unique=False).keys() == {"c", "d"}


def test_target_paths_reject_unsafe_names():
    t = Target("/lake")
    assert t.path("tenant_07", "ledger") == "/lake/tenant_07/ledger"
    with pytest.raises(ConfigError):
        t.path("tenant_07", "../x")


def test_jdbc_options_and_secret_hiding():
    # Made-up credentials for the test.
    conn = JdbcConnector(mysql_url("db-1.example", 3306, "app07_prod"), "reader", "s3cr3t-made-up")
    opts = conn.jdbc_options("app07_prod")
    assert opts["url"] == "jdbc:mysql://db-1.example:3306/app07_prod?useSSL=true&requireSSL=true"
    assert opts["fetchsize"] == "10000"
    assert opts["sessionInitStatement"] == "USE `app07_prod`"
    assert opts["preferTimestampNTZ"] == "true"
    assert "s3cr3t" not in repr(conn)
    src = Source("tenant_07", "app07_prod", conn, password="s3cr3t-made-up")
    assert "s3cr3t" not in repr(src)
    assert conn.bind("app07_prod", "SELECT * FROM {ledger} WHERE x = 1") == "SELECT * FROM `app07_prod`.`ledger` WHERE x = 1"
    assert "information_schema.tables" in MYSQL.catalog_query("app'07")
    assert "'app''07'" in MYSQL.catalog_query("app'07")
    assert table_references("SELECT 1 FROM {a} JOIN {b} ON 1=1 JOIN {a}") == ["a", "b"]


def test_split_predicates_cover_everything():
    assert equal_width_bounds(1, 100, 4) == [26, 51, 76]
    preds = range_predicates("`id`", 1, 100, 4)
    assert preds[0] == "(`id` < 26 OR `id` IS NULL)"
    assert preds[-1] == "(`id` >= 76)"
    assert len(preds) == 4
    assert boundary_predicates("`x`", []) == ["1 = 1"]


def test_backslashes_in_literals():
    assert MYSQL.string("a\\b'c") == "'a\\\\b''c'" and DERBY.string("a\\b") == "'a\\b'"


def test_high_mark_query_runs_in_the_source():
    from lakeferry.plans.incremental import high_mark_sql

    conn = JdbcConnector(mysql_url("db", 3306, "app07_prod"))
    sql = conn.bind("app07_prod", high_mark_sql(MYSQL, "updated_at", "2024-01-01 10:00:00.000000"), {"source": "ledger"})
    assert sql == (
        "SELECT COUNT(*) AS n, MAX(`updated_at`) AS hi FROM `app07_prod`.`ledger` "
        "WHERE `updated_at` IS NOT NULL AND `updated_at` > '2024-01-01 10:00:00.000000'"
    )


def test_command_line_arguments(tmp_path):
    from lakeferry.cli import parse_argv, read_secret

    args = parse_argv(["--JOB_NAME", "nightly", "--TABLES_TO_EXTRACT", "", "--TARGET_FORMAT", "Parquet"])
    assert args == {"JOB_NAME": "nightly", "TABLES_TO_EXTRACT": "", "TARGET_FORMAT": "Parquet"}
    with pytest.raises(ConfigError):
        parse_argv(["--NOT_AN_ARGUMENT", "x"])
    with pytest.raises(ConfigError):
        parse_argv(["--JOB_NAME"])
    # A secret file made up for the test.
    secret = tmp_path / "secret.json"
    secret.write_text('{"username": "reader", "password": "made-up"}')
    assert read_secret(str(secret)) == ("reader", "made-up")
