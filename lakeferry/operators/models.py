"""Learned expectations over the run log: attempt durations and landed volumes.

The duration model is a Spark ML linear regression on log-duration with the
table, the schema and log-size as features, trained on finished successful
attempts; it predicts every attempt so a planner can see which tables risk the
60-minute limit.  The volume check learns each table's typical daily row count
from its preceding days (median and median absolute deviation over a trailing
window) and flags days that fall far outside it, such as a partial copy or a
truncated source.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.operators.runlog import latest_success_per_day

LIMIT_SECONDS = 3600.0


def duration_features(run_log: DataFrame) -> DataFrame:
    tables = run_log.where(F.col("source_table").isNotNull())
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return tables.select(
        "run_id",
        "source_schema",
        "source_table",
        "status",
        seconds.alias("duration_seconds"),
        F.log1p(F.coalesce(F.col("rows_written"), F.lit(0)).cast("double")).alias("log_rows"),
        F.log1p(F.coalesce(F.col("bytes_written"), F.lit(0)).cast("double")).alias("log_bytes"),
        F.col("rows_written").isNotNull().cast("double").alias("has_size"),
    )


def training_rows(run_log: DataFrame) -> DataFrame:
    """Finished successful table attempts with their log duration as label."""
    feats = duration_features(run_log)
    return feats.where(
        (F.lower(F.col("status")) == "ok") & F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") > 0)
    ).withColumn("label", F.log(F.col("duration_seconds")))


def fit_duration_model(train: DataFrame) -> PipelineModel:
    """Linear regression of log duration on one-hot table and schema and log sizes."""
    stages = [
        StringIndexer(inputCols=["source_table", "source_schema"], outputCols=["t_idx", "s_idx"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["t_idx", "s_idx"], outputCols=["t_vec", "s_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["t_vec", "s_vec", "log_rows", "log_bytes", "has_size"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(train)


def predict_durations(model: PipelineModel, feats: DataFrame, limit_seconds: float = LIMIT_SECONDS) -> DataFrame:
    predicted = F.exp(F.col("prediction"))
    return model.transform(feats).select(
        "run_id",
        "source_schema",
        "source_table",
        "duration_seconds",
        predicted.alias("predicted_seconds"),
        (predicted >= F.lit(limit_seconds)).alias("predicted_over_limit"),
    )


def duration_model(run_log: DataFrame, limit_seconds: float = LIMIT_SECONDS) -> DataFrame:
    """Predicted duration of every table attempt and whether it risks the run limit."""
    model = fit_duration_model(training_rows(run_log))
    return predict_durations(model, duration_features(run_log), limit_seconds)


def _median(arr, k):
    """Median of a sorted array column of length ``k`` (NULL when empty)."""
    lower = F.element_at(arr, ((k + 1) / 2).cast("int"))
    upper = F.element_at(arr, (k / 2 + 1).cast("int"))
    return F.when(k > 0, (lower + upper) / 2)


def volume_anomalies(run_log: DataFrame, history_days: int = 14, min_history: int = 5, threshold: float = 5.0) -> DataFrame:
    """Daily landed rows per table against the table's trailing median.

    A day is flagged when it deviates from the median of up to ``history_days``
    preceding landed days by more than ``threshold`` robust deviations (MAD,
    scaled to a standard deviation, with a floor of 1% of the median), once at
    least ``min_history`` days are known.
    """
    days = latest_success_per_day(run_log)
    w = Window.partitionBy("source_schema", "source_table").orderBy("run_day").rowsBetween(-history_days, -1)
    hist = days.withColumn("__hist", F.collect_list(F.col("rows_written").cast("double")).over(w))
    sorted_hist = F.array_sort(F.filter("__hist", lambda x: x.isNotNull()))
    n = F.size(sorted_hist)
    expected = _median(sorted_hist, n)
    staged = hist.withColumn("__h", sorted_hist).withColumn("__n", n).withColumn("expected_rows", expected)
    dev = F.array_sort(F.transform("__h", lambda x: F.abs(x - F.col("expected_rows"))))
    mad = _median(dev, F.col("__n"))
    scale = F.greatest(mad * F.lit(1.4826), F.col("expected_rows") * F.lit(0.01), F.lit(1.0))
    score = (F.col("rows_written").cast("double") - F.col("expected_rows")) / scale
    return staged.select(
        "source_schema",
        "source_table",
        "run_day",
        "rows_written",
        F.col("expected_rows"),
        F.col("__n").alias("history_days"),
        score.alias("score"),
        ((F.col("__n") >= min_history) & (F.abs(score) > threshold)).alias("anomaly"),
    )
