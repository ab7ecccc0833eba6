"""Reversals of reversals, compared with following every chain by hand."""

from __future__ import annotations

import random

import pytest

from lakeferry.operators.reversals import settle_reversals
from lakeferry.plans.lake import table

SCHEMA = "db_name string, entry_id long, reversal_of long, status string"


def by_hand(rows):
    ids = {(r[0], r[1]) for r in rows}
    pointing: dict[tuple, set] = {}
    for db, entry, target, status in rows:
        if status == "posted" and target is not None and target < entry and (db, target) in ids:
            pointing.setdefault((db, target), set()).add((db, entry))
    stands: dict[tuple, bool] = {}
    for key in sorted(ids, key=lambda k: -k[1]):  # later entries are settled first
        stands[key] = not any(stands[s] for s in pointing.get(key, ()))
    return sorted((*k, len(s), stands[k]) for k, s in pointing.items())


def chains(seed: int):
    rng = random.Random(seed)
    rows = [("chain", i, i - 1 if i else None, "posted") for i in range(200)]
    rows += [("hot", i, 0 if i % 3 else i - 1, "posted") for i in range(300)]
    for i in range(400):
        rows.append((f"tree {i % 2}", i, rng.choice([None, rng.randrange(-2, 420), max(0, i - 2)]), rng.choice(["posted"] * 5 + ["Posted", "void"])))
    return rows + rows[:20]


@pytest.mark.parametrize("seed", [1, 2])
def test_chains_of_any_shape(spark, seed):
    rows = chains(seed)
    got = settle_reversals(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["db_name", "entry_id", "reversals", "stands"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_ledgers_without_reversals(spark):
    assert settle_reversals(spark.createDataFrame([("a", 1, None, "posted"), ("a", 2, 9, "posted")], SCHEMA)).isEmpty()


def test_all_tenants(spark, sf001):
    ledger = table(spark, sf001, "src_ledger")
    rows = [tuple(r) for r in ledger.select("db_name", "entry_id", "reversal_of", "status").collect()]
    assert sorted(map(tuple, settle_reversals(ledger).collect())) == by_hand(rows)
