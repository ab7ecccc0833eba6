"""Approximate and planned results checked against brute force."""

from __future__ import annotations

import json
import math

import pandas as pd

from lakeferry.operators import quality, splits
from lakeferry.plans import source_checks


def test_percentiles_within_rank_error(spark, sf001):
    got = source_checks.approx_amount_percentiles(spark, sf001).collect()
    ledger = spark.read.parquet(f"{sf001}/src_ledger.parquet").select("db_name", "currency", "amount").toPandas()
    groups = {k: sorted(g["amount"].dropna()) for k, g in ledger.groupby(["db_name", "currency"], dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.db_name, r.currency)]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.005 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "result must be a value of the group"
            assert min(abs(k - exact) for k in ranks) <= slack


def test_distinct_estimates_within_error(spark, sf001):
    got = {(r.db_name, r.column_name): r.estimate for r in source_checks.approx_distinct_profile(spark, sf001).collect()}
    ledger = spark.read.parquet(f"{sf001}/src_ledger.parquet").toPandas()
    within = 0
    for (db, col), est in got.items():
        exact = ledger.loc[ledger.db_name == db, col].dropna().astype(str).nunique()
        if exact < 100:
            assert est == exact
        assert abs(est - exact) <= 0.15 * exact
        within += abs(est - exact) <= 0.05 * exact
    assert within >= 0.95 * len(got)


def test_quantile_plan_meets_its_tolerance(spark, sf001):
    plan = source_checks.quantile_split_plan(spark, sf001).orderBy("split").collect()
    ids = spark.read.parquet(f"{sf001}/src_ledger.parquet").select("account_id").toPandas()["account_id"]
    vals = ids.dropna()
    n = len(vals)
    assert sum(r.row_count for r in plan) == len(ids)
    for i, r in enumerate(plan[:-1], start=1):
        b = r.upper
        assert (vals < b).sum() / n <= i / 16 + 0.01
        assert (vals <= b).sum() / n >= i / 16 - 0.01


def test_halving_plan_matches_brute_force(spark, sf001):
    got = [tuple(r) for r in source_checks.adaptive_split_for_skew(spark, sf001).orderBy("lower").collect()]
    vals = spark.read.parquet(f"{sf001}/src_ledger.parquet").select("account_id").toPandas()["account_id"].dropna()
    limit = math.ceil(len(vals) / 64)
    out, todo = [], [(int(vals.min()), int(vals.max()))]
    while todo:
        lo, hi = todo.pop()
        c = int(((vals >= lo) & (vals <= hi)).sum())
        if c > limit and lo < hi:
            m = (lo + hi) // 2
            todo += [(lo, m), (m + 1, hi)]
        elif c:
            out.append((lo, hi, c))
    assert got == sorted(out)


def test_hot_keys_within_error(spark, sf001):
    got = {(r.db_name, r.account_id): r.share_estimate for r in source_checks.hot_key_detection(spark, sf001).collect()}
    ledger = spark.read.parquet(f"{sf001}/src_ledger.parquet").select("db_name", "account_id").toPandas().dropna()
    share = ledger.groupby(["db_name", "account_id"]).size() / ledger.groupby("db_name").size()
    for key, s in share.items():
        if s >= 0.02:
            assert key in got
        if s < 0.01:
            assert key not in got
    for key, est in got.items():
        assert abs(est - share[key]) <= 0.005
    assert ("app07_prod", 1) in got


def test_json_validation_matches_a_strict_parser(spark):
    # Made-up JSON texts for the test, valid and broken.
    texts = ['{"a": 1}', " [1, 2] ", "", "   ", '{"a": ', "NaN", '{"a": NaN}', None, '"x"', "{'a': 1}", "tru"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, j string")
    valid, bad = quality.split_by_json_validity(df, "j")
    reasons = {r.id: r.reason for r in bad.collect()}

    def strict(t):
        if t is None:
            return None
        if t.strip() == "":
            return "empty"
        try:
            json.loads(t, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            return "invalid"
        return None

    expected = {i: strict(t) for i, t in enumerate(texts) if strict(t) is not None}
    assert reasons == expected
    assert valid.count() + bad.count() == len(texts)


def test_equal_width_plan_counts_every_row(spark, sf001):
    plan = splits.equal_width_plan(spark.read.parquet(f"{sf001}/src_ledger.parquet"), "entry_id", 8, "db_name")
    total = plan.groupBy().sum("row_count").first()[0]
    assert total == spark.read.parquet(f"{sf001}/src_ledger.parquet").count()
    assert isinstance(pd.DataFrame(plan.collect()), pd.DataFrame)


def test_primary_key_check_matches_brute_force(spark, sf001):
    from lakeferry.plans import catalog_reports

    got = {(r.db_name, r.table_name): r for r in catalog_reports.primary_key_check(spark, sf001).collect()}
    caps = spark.read.parquet(f"{sf001}/column_captures.parquet").toPandas().drop_duplicates()
    names = {"accounts": "src_accounts", "ledger": "src_ledger", "audit_log": "src_audit_log"}
    data = {t: spark.read.parquet(f"{sf001}/{n}.parquet").toPandas() for t, n in names.items()}
    caps = caps[caps.table_name.isin(list(names))]
    latest = caps[caps.captured_at == caps.groupby(["table_schema", "table_name"]).captured_at.transform("max")]
    assert len(got) == latest[["table_schema", "table_name"]].drop_duplicates().shape[0]
    for (db, t), g in latest.groupby(["table_schema", "table_name"]):
        keys = list(g[g.column_key == "PRI"].sort_values("ordinal_position").column_name)
        r = got[(db, t)]
        assert list(r.key_columns) == keys
        rows = data[t][data[t].db_name == db]
        assert r.rows == len(rows)
        hashable = rows.map(lambda v: v.hex() if isinstance(v, bytearray | bytes) else v)
        assert r.repeat_rows == len(rows) - len(hashable.drop_duplicates())
        if keys:
            assert r.null_keys == int(rows[keys].isna().any(axis=1).sum())
            counts = rows.groupby(keys, dropna=False).size()
            assert r.repeated_keys == int((counts > 1).sum())
        else:
            assert (r.null_keys, r.repeated_keys) == (0, 0)


def test_json_validation_on_accounts(spark, sf001):
    from lakeferry.plans import source_checks

    got = {(r.db_name, r.account_id): (r.reason, r.length) for r in source_checks.json_column_validation(spark, sf001).collect()}
    acc = spark.read.parquet(f"{sf001}/src_accounts.parquet").select("db_name", "account_id", "profile_json").collect()
    want = {}
    for r in acc:
        t = r.profile_json
        if t is None:
            continue
        if t.strip(" \t\n\r") == "":
            want[(r.db_name, r.account_id)] = ("empty", len(t))
            continue
        try:
            json.loads(t, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            want[(r.db_name, r.account_id)] = ("invalid", len(t))
    assert got == want


def test_reconcile_counts_missing_and_extra_repeats(spark):
    src = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("b", 2)], "db string, v int")
    landed = spark.createDataFrame([("a", 1), ("a", None), ("a", None), ("b", 3)], "db string, v int")
    got = {r.db: (r.source_rows, r.landed_rows, r.missing, r.extra) for r in quality.reconcile(src, landed, ["db"]).collect()}
    assert got == {"a": (3, 3, 1, 1), "b": (1, 1, 1, 1)}
