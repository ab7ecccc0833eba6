"""The open-ended run-log models: held-out accuracy and a brute-force recount."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from lakeferry.operators import models


def test_duration_model_beats_the_median_on_held_out_attempts(spark, sf001):
    run_log = spark.read.parquet(f"{sf001}/run_log.parquet")
    rows = models.training_rows(run_log)
    held_out = F.pmod(F.xxhash64("run_id"), F.lit(5)) == 0
    train, test = rows.where(~held_out), rows.where(held_out)
    model = models.fit_duration_model(train)
    scored = models.predict_durations(model, test).toPandas()
    median = train.approxQuantile("duration_seconds", [0.5], 0.0)[0]
    err_model = (scored.predicted_seconds.apply(math.log) - scored.duration_seconds.apply(math.log)).abs().median()
    err_base = (scored.duration_seconds.apply(math.log) - math.log(median)).abs().median()
    assert len(scored) > 10
    assert err_model < err_base


def test_volume_anomalies_match_a_brute_force_recount(spark, sf001):
    run_log = spark.read.parquet(f"{sf001}/run_log.parquet")
    got = models.volume_anomalies(run_log).toPandas()
    days = models.latest_success_per_day(run_log).toPandas().sort_values(["source_schema", "source_table", "run_day"])
    want = []
    for _, g in days.groupby(["source_schema", "source_table"]):
        vals = list(g.rows_written.astype(float))
        for i, (_, r) in enumerate(g.iterrows()):
            hist = [v for v in vals[max(0, i - 14):i] if not math.isnan(v)]
            if hist:
                med = float(pd.Series(hist).median())
                mad = float(pd.Series([abs(v - med) for v in hist]).median())
                scale = max(mad * 1.4826, med * 0.01, 1.0)
                score = (r.rows_written - med) / scale
                flag = len(hist) >= 5 and abs(score) > 5.0
            else:
                med, score, flag = None, None, False
            want.append((r.source_schema, r.source_table, r.run_day, med, score, flag))
    want = pd.DataFrame(want, columns=["source_schema", "source_table", "run_day", "expected_rows", "score", "anomaly"])
    merged = got.merge(want, on=["source_schema", "source_table", "run_day"], suffixes=("", "_bf"))
    assert len(merged) == len(got) == len(want)
    assert (merged.anomaly == merged.anomaly_bf).all()
    both = merged.dropna(subset=["expected_rows_bf"])
    assert ((both.expected_rows - both.expected_rows_bf).abs() < 1e-6).all()
    assert ((both.score - both.score_bf).abs() < 1e-6).all()
