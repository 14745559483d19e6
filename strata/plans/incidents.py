"""Incidents: burst features → logistic regression → mass-closure predictions.

A mass closure is a burst of incidents closed with the same note within
minutes. Per incident the features are keyword flags and three centred
window counts: similar incidents (same close note, ±450 s), nearby incidents
(any note, ±30 s) and the greatest nearby count within ±450 s. The label is
15 or more similar incidents. A regression trained on 120 days before an
anchor date, with an L2 penalty searched on the latest quarter of that window,
scores the last three days.

Window counts are computed on histograms of distinct times split into time
buckets (see :mod:`strata.operators.windows`), never as a single-partition
window over the whole table.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping
from multiprocessing.pool import ThreadPool

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.numbers import log_count, threshold_label
from strata.functions.text import keyword_flag
from strata.models.logistic import (
    coefficients, fit_classifier, l2_grid, linear_probability, predict, prediction_quality,
    scaling_sql, tune_l2,
)
from strata.operators.aggregates import column_moments
from strata.operators.filters import since_anchor, trailing_days
from strata.operators.quality import same_rows
from strata.operators.sequences import BEFORE, UP_TO, nearest_marks
from strata.operators.windows import (
    range_counts, range_counts_then_max, sequential_split, standard_scale,
)
from strata.session import reliable_checkpoint, table, work_dir
from strata.sinks.catalog import register_external, replace_view
from strata.sinks.files import balanced, write_jsonl
from strata.sources.files import read_json

# Phrases that mark a network incident (matched ignoring case).
NETWORK_WORDS = ("socket timeout", "nic redundancy", "ping failure", "networkredundancylostalarm")
NAGIOS_WORDS = ("nagios",)
AUTOSYS_WORDS = ("autosys",)
NO_NOTES = "no notes"
SIMILAR_HALF_S = 450
NEARBY_HALF_S = 30
LABEL_AT = 15
ANCHOR = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 120
RECENT_DAYS = 3
FLAGS = ("network_incident", "nagios_incident", "autosys_incident")
MODEL_INPUTS = ("network_incident", "nagios_incident", "autosys_incident", "scaled_log_avg_count",
                "network_storm", "nagios_storm", "autosys_storm")
FEATURE_COLUMNS = ("number", "time_opened", "network_incident", "nagios_incident",
                   "autosys_incident", "avg_count", "description", "close_notes", "close_count",
                   "minute_count", "label")
SPLIT_COLUMNS = ("time_opened", "number", "close_notes", "description")
SCORING_MONTH = "2023-06"
# Fixed coefficients used by the batch-scoring job when no model is given.
DEFAULT_WEIGHTS = {"network_incident": 0.4, "nagios_incident": 0.3, "autosys_incident": 0.2,
                   "scaled_log_avg_count": 1.5, "network_storm": 0.5, "nagios_storm": 0.4,
                   "autosys_storm": 0.3}
DEFAULT_INTERCEPT = -2.0
INCIDENT_DDL = "number STRING, opened_at TIMESTAMP, description STRING, close_notes STRING, ym_opened STRING"


def burst_features(incidents: DataFrame, full_precision: bool = False) -> DataFrame:
    """One feature row per incident row (repeats kept), columns :data:`FEATURE_COLUMNS`.

    Times are whole epoch seconds (rounded down) unless ``full_precision``, in
    which case microseconds are used and the windows are exactly ±450 and ±30 s.
    """
    unit = 1_000_000 if full_precision else 1
    t = F.unix_micros("opened_at") if full_precision else F.unix_seconds("opened_at")
    base = incidents.withColumns({"_t": t, "_key": F.coalesce(F.col("close_notes"),
                                                               F.lit(NO_NOTES))})
    counted = F.col("number").isNotNull()
    # Whole seconds bound a ±450 s frame to 901 distinct times; microseconds do not,
    # so full-precision counts use the block method, linear however dense a burst is.
    method = "blocks" if full_precision else "frame"
    similar = range_counts(base, "_t", counted, SIMILAR_HALF_S * unit, "close_count",
                           by=["_key"], method=method)
    nearby = range_counts_then_max(base, "_t", counted, NEARBY_HALF_S * unit,
                                   SIMILAR_HALF_S * unit, "minute_count", "avg_count",
                                   method=method)
    # Both count tables have one row per distinct time (and note); the rows join back once.
    per_time = similar.join(nearby, ["_t"], "left")
    return base.join(per_time, ["_key", "_t"], "left").select(
        "number",
        F.col("opened_at").alias("time_opened"),
        keyword_flag("description", NETWORK_WORDS).alias("network_incident"),
        keyword_flag("description", NAGIOS_WORDS).alias("nagios_incident"),
        keyword_flag("description", AUTOSYS_WORDS).alias("autosys_incident"),
        F.col("avg_count").cast("long").alias("avg_count"),
        "description", "close_notes",
        F.col("close_count").cast("long").alias("close_count"),
        F.col("minute_count").cast("long").alias("minute_count"),
        threshold_label("close_count", LABEL_AT).alias("label"),
    )


def mass_closures(features: DataFrame, gap: int = SIMILAR_HALF_S) -> DataFrame:
    """Bursts of labelled incidents with the same note, at most ``gap`` seconds between neighbours.

    Returns note, first_opened, last_opened, incidents (rows) and numbers (distinct ones).
    Every labelled row is in exactly one closure. Notes are compared exactly, null as
    'no notes'.
    """
    rows = features.where("label").select(
        F.coalesce("close_notes", F.lit(NO_NOTES)).alias("note"), "number", "time_opened",
        F.unix_seconds("time_opened").alias("second"))
    times = nearest_marks(rows.select("note", "second").distinct(), "note", "second",
                          {"previous": (F.lit(True), BEFORE)})
    begins = F.col("previous").isNull() | (F.col("second") - F.col("previous") > gap)
    closures = nearest_marks(times, "note", "second", {"began": (begins, UP_TO)})
    same = rows.groupBy("note", "second", "number").agg(
        F.min("time_opened").alias("first"), F.max("time_opened").alias("last"),
        F.count("*").alias("rows"))
    return (same.join(closures.select("note", "second", "began"), ["note", "second"])
            .groupBy("note", "began", "number")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"),
                 F.sum("rows").alias("rows"))
            .groupBy("note", "began")
            .agg(F.min("first").alias("first_opened"), F.max("last").alias("last_opened"),
                 F.sum("rows").alias("incidents"), F.count("number").alias("numbers"))
            .drop("began"))


def training_window(features: DataFrame, anchor: dt.datetime = ANCHOR,
                    days: int = LOOKBACK_DAYS) -> DataFrame:
    return since_anchor(features, "time_opened", anchor, days)


def moments(rows: DataFrame) -> tuple[int, float | None, float | None]:
    """``(n, mean, sample std)`` of ``ln(avg_count + 1)``: one small row to the driver."""
    r = column_moments(rows.select(log_count("avg_count").alias("x")), "x").first()
    return int(r["n"]), r["mean"], r["std"]


def model_inputs(rows: DataFrame, mean: float | None, std: float | None) -> DataFrame:
    """The seven model inputs from feature rows, scaled with the given moments."""
    scaled = standard_scale(log_count("avg_count"), F.lit(mean).cast("double"),
                            F.lit(std).cast("double"))
    flags = {f: F.col(f).cast("double") for f in FLAGS}
    return rows.withColumns({**flags, "scaled_log_avg_count": scaled}).withColumns({
        "network_storm": F.col("scaled_log_avg_count") * F.col("network_incident"),
        "nagios_storm": F.col("scaled_log_avg_count") * F.col("nagios_incident"),
        "autosys_storm": F.col("scaled_log_avg_count") * F.col("autosys_incident"),
    })


def train_eval_split(rows: DataFrame) -> DataFrame:
    """``is_eval`` true for the latest quarter of rows in the split order."""
    return sequential_split(rows, [F.col(c).asc_nulls_first() for c in SPLIT_COLUMNS])


def _prepared(spark: SparkSession, tables_dir: str):
    """Training rows with model inputs and the split, materialised once."""
    feats = burst_features(table(spark, tables_dir, "incidents"))
    window = training_window(feats)
    n, mean, std = moments(window)
    split = train_eval_split(model_inputs(window, mean, std))
    return reliable_checkpoint(split), mean, std


def l2_search(split: DataFrame, trials: int = 10) -> list[tuple[float, float]]:
    train = split.where(~F.col("is_eval"))
    evaluation = split.where(F.col("is_eval"))
    return tune_l2(train, evaluation, MODEL_INPUTS, "label", l2_grid(trials))


def best_l2(results: list[tuple[float, float | None]]) -> float:
    """Highest AUC; the smallest penalty on ties (a null AUC ranks last)."""
    def rank(r):
        auc = r[1]
        return (-(auc if auc is not None and not math.isnan(auc) else -1.0), r[0])
    return sorted(results, key=rank)[0][0]


def scaler_stage(mean: float | None, std: float | None) -> SQLTransformer:
    return SQLTransformer(statement=scaling_sql("avg_count", "scaled_log_avg_count", mean, std,
                                                FLAGS))


def fit_model(split: DataFrame, mean: float | None, std: float | None, l2: float):
    """Regression on the training rows, with the scaling stage stored in front of it."""
    train = split.where(~F.col("is_eval")).select("avg_count", "label", *FLAGS)
    train = train.withColumns({f: F.col(f).cast("double") for f in FLAGS})
    return fit_classifier(train, MODEL_INPUTS, "label", l2, scaler=scaler_stage(mean, std))


BACKTEST_COLUMNS = ("month string, training_rows long, test_rows long, mass_closures long, "
                    "predicted long, hits long, auc double")


def backtest(features: DataFrame, days: int = LOOKBACK_DAYS, l2: float = 1.0,
             parallelism: int = 4) -> DataFrame:
    """How well each month would have been predicted by a model of the ``days`` before it.

    One row per month with rows of its own and before it. ``predicted``, ``hits`` and ``auc``
    are null where the training rows have one label only, ``auc`` also where the month has.
    The features are stored once; only one row per month comes to the driver.
    """
    spark = features.sparkSession
    rows = reliable_checkpoint(features.where("time_opened IS NOT NULL").select(
        "time_opened", F.date_format("time_opened", "yyyy-MM").alias("month"), "avg_count", "label",
        *[F.col(f).cast("double").alias(f) for f in FLAGS]))
    months = rows.groupBy("month").agg(
        F.count("*").alias("rows"), F.count_if("label").alias("closures")).orderBy("month").collect()

    def one_month(tested) -> tuple | None:
        start = dt.datetime.strptime(tested["month"], "%Y-%m").replace(tzinfo=dt.timezone.utc)
        train = rows.where((F.col("time_opened") >= start - dt.timedelta(days=days))
                           & (F.col("time_opened") < start))
        count, labels = train.agg(F.count("*"), F.count_distinct("label")).first()
        if not count:
            return None
        quality = (None, None, None)
        if labels == 2:
            _, mean, std = moments(train)
            model = fit_classifier(train, MODEL_INPUTS, "label", l2, scaler=scaler_stage(mean, std))
            quality = prediction_quality(model, rows.where(F.col("month") == tested["month"]), "label")
        return tested["month"], count, tested["rows"], tested["closures"], *quality

    with ThreadPool(parallelism) as pool:
        results = [r for r in pool.map(one_month, months) if r]
    return spark.createDataFrame(results, BACKTEST_COLUMNS)


# Jobs over a folder of tables ------------------------------------------------------


def incident_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows of every incident, published as the view ``incident_features``."""
    return replace_view(burst_features(table(spark, tables_dir, "incidents")), "incident_features")


def incident_mass_closures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mass closures among ``incidents``."""
    return mass_closures(burst_features(table(spark, tables_dir, "incidents")))


def incident_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mass-closure model tested on every month of ``incidents``."""
    return backtest(burst_features(table(spark, tables_dir, "incidents")))


def incident_feature_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    window = training_window(burst_features(table(spark, tables_dir, "incidents")))
    return column_moments(window.select(log_count("avg_count").alias("x")), "x") \
        .select(F.col("n").cast("long"), "mean", "std")


def incident_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    window = training_window(burst_features(table(spark, tables_dir, "incidents")))
    _, mean, std = moments(window)
    return model_inputs(window, mean, std).select("number", "time_opened", "label", *MODEL_INPUTS)


def incident_train_eval_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    window = training_window(burst_features(table(spark, tables_dir, "incidents")))
    return train_eval_split(window).select("number", "time_opened", "close_notes", "label",
                                           "is_eval")


def incident_l2_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, _, _ = _prepared(spark, tables_dir)
    results = l2_search(split)
    return spark.createDataFrame(results, "l2 double, auc double")


def _fitted(spark: SparkSession, tables_dir: str):
    split, mean, std = _prepared(spark, tables_dir)
    model = fit_model(split, mean, std, best_l2(l2_search(split)))
    return model, mean, std


def incident_model_fit(spark: SparkSession, tables_dir: str,
                       model_path: str | None = None) -> DataFrame:
    """Fit with the best penalty; the model (with its scaling stage) is saved to
    ``model_path`` (default: a new folder under the checkpoint folder)."""
    model, mean, std = _fitted(spark, tables_dir)
    model.write().overwrite().save(model_path or work_dir(spark, "incident-model"))
    return spark.createDataFrame(coefficients(model, MODEL_INPUTS), "term string, coefficient double")


def recent_rows(features: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    return trailing_days(features, "time_opened", days)


def incident_recent_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = recent_rows(burst_features(table(spark, tables_dir, "incidents")))
    return feats.select("number", "time_opened", *FLAGS, "avg_count", "close_count",
                        "minute_count", "label")


def incident_predictions(spark: SparkSession, tables_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Last three days scored with the fitted model; published as ``incident_predictions``.

    With ``model_path`` the model saved by :func:`incident_model_fit` is used
    (its scaling stage carries the training moments); otherwise it is fitted.
    """
    if model_path:
        from pyspark.ml import PipelineModel

        model = PipelineModel.load(model_path)
    else:
        model, _, _ = _fitted(spark, tables_dir)
    recent = recent_rows(burst_features(table(spark, tables_dir, "incidents")))
    rows = recent.select("number", "time_opened", "label", "avg_count", *FLAGS) \
        .withColumns({f"_{f}": F.col(f) for f in FLAGS})
    rows = rows.withColumns({f: F.col(f).cast("double") for f in FLAGS})
    scored = predict(model, rows)
    out = scored.select("number", "time_opened", "predicted_label", "label", "avg_count",
                        *[F.col(f"_{f}").alias(f) for f in FLAGS])
    return replace_view(out, "incident_predictions")


def store_by_month(incidents: DataFrame, path: str) -> None:
    """Write incidents partitioned by ``ym_opened``."""
    balanced(incidents, ["ym_opened"]).write.mode("overwrite").partitionBy("ym_opened").parquet(path)


def month_rows(spark: SparkSession, path: str, month: str, name: str = "incidents_by_month") -> DataFrame:
    """Register month-partitioned incident files as a table and read one month."""
    t = register_external(spark, name, path, INCIDENT_DDL, ["ym_opened"])
    return t.where(F.col("ym_opened") == F.lit(month))


def incident_month_rows(spark: SparkSession, tables_dir: str, month: str = SCORING_MONTH) -> DataFrame:
    path = work_dir(spark, "incidents-by-month")
    store_by_month(table(spark, tables_dir, "incidents"), path)
    return month_rows(spark, path, month)


SCORE_COLUMNS = ("number", "time_opened", "close_notes", "network_incident", "nagios_incident",
                 "autosys_incident", "close_count", "minute_count", "avg_count", "probability",
                 "predicted_label")


def score_month(month_incidents: DataFrame, weights: Mapping[str, float], intercept: float,
                mean: float | None, std: float | None) -> DataFrame:
    """Score one month with fixed coefficients at full timestamp precision."""
    rows = month_incidents.withColumn("close_notes",
                                      F.coalesce(F.col("close_notes"), F.lit(NO_NOTES)))
    feats = model_inputs(burst_features(rows, full_precision=True), mean, std) \
        .withColumn("probability", linear_probability(dict(weights), intercept))
    flags = {f: F.col(f) > F.lit(0.5) for f in FLAGS}
    out = feats.withColumns(flags).withColumn("predicted_label",
                                              F.col("probability") >= F.lit(0.5))
    return out.select(*SCORE_COLUMNS).distinct()


def score_schema() -> T.StructType:
    return T.StructType([
        T.StructField("number", T.StringType()), T.StructField("time_opened", T.TimestampType()),
        T.StructField("close_notes", T.StringType()),
        *[T.StructField(f, T.BooleanType()) for f in FLAGS],
        T.StructField("close_count", T.LongType()), T.StructField("minute_count", T.LongType()),
        T.StructField("avg_count", T.LongType()), T.StructField("probability", T.DoubleType()),
        T.StructField("predicted_label", T.BooleanType()),
    ])


def write_scores(spark: SparkSession, scores: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines (nulls kept), read back, and fail unless the rows are equal."""
    write_jsonl(scores, path)
    back = read_json(spark, path, lines=True, schema=score_schema())
    if not same_rows(scores, back):
        raise RuntimeError(f"JSON Lines at {path} do not read back as the scored rows")
    return back


def incident_batch_scoring(spark: SparkSession, tables_dir: str, month: str = SCORING_MONTH,
                           weights: Mapping[str, float] | None = None,
                           intercept: float = DEFAULT_INTERCEPT, mean: float | None = None,
                           std: float | None = None) -> DataFrame:
    """One month scored with given coefficients and training moments; stored as JSON Lines.

    The month is selected with a filter on ``ym_opened``: on incidents stored by
    month it prunes to that partition. Without given moments, those of the
    training window are computed first.
    """
    incidents = table(spark, tables_dir, "incidents")
    if mean is None and std is None:
        _, mean, std = moments(training_window(burst_features(incidents)))
    month_df = incidents.where(F.col("ym_opened") == F.lit(month))
    scores = reliable_checkpoint(score_month(month_df, weights or DEFAULT_WEIGHTS, intercept,
                                             mean, std))
    return write_scores(spark, scores, work_dir(spark, "incident-scores"))


# Reference SQL (DuckDB) --------------------------------------------------------------


def _features_sql(source: str, time_expr: str, unit: int) -> str:
    """Feature rows of ``source`` with plain (single-partition) range windows."""
    similar, nearby = SIMILAR_HALF_S * unit, NEARBY_HALF_S * unit
    net = " OR ".join(f"contains(lower(description), '{w}')" for w in NETWORK_WORDS)
    return f"""
WITH base AS (
  SELECT *, {time_expr} AS s, coalesce(close_notes, '{NO_NOTES}') AS nk FROM {source}),
w AS (
  SELECT *,
    count(number) OVER (PARTITION BY nk ORDER BY s RANGE BETWEEN {similar} PRECEDING AND {similar} FOLLOWING) AS close_count,
    count(number) OVER (ORDER BY s RANGE BETWEEN {nearby} PRECEDING AND {nearby} FOLLOWING) AS minute_count
  FROM base),
w2 AS (
  SELECT *, max(minute_count) OVER (ORDER BY s RANGE BETWEEN {similar} PRECEDING AND {similar} FOLLOWING) AS avg_count
  FROM w)
SELECT number, opened_at AS time_opened,
  coalesce({net}, false) AS network_incident,
  coalesce(contains(lower(description), 'nagios'), false) AS nagios_incident,
  coalesce(contains(lower(description), 'autosys'), false) AS autosys_incident,
  avg_count, description, close_notes, close_count, minute_count,
  coalesce(close_count >= {LABEL_AT}, false) AS label
FROM w2
"""


FEATURES_SQL = _features_sql("incidents", "CAST(floor(epoch(opened_at)) AS BIGINT)", 1)

_TRAINING_SQL = f"""
SELECT * FROM ({FEATURES_SQL}) f
WHERE time_opened >= TIMESTAMPTZ '2023-07-01 00:00:00+00' - INTERVAL {LOOKBACK_DAYS} DAY
"""

FEATURE_MOMENTS_SQL = f"""
SELECT count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std
FROM (SELECT ln(avg_count + 1) AS x FROM ({_TRAINING_SQL}) t) m
"""


def _inputs_sql(rows_sql: str) -> str:
    return f"""
WITH m AS ({FEATURE_MOMENTS_SQL}),
r AS (
  SELECT t.*, CASE WHEN m.std IS NULL OR m.std = 0 THEN 0.0
                   ELSE (ln(t.avg_count + 1) - m.mean) / m.std END AS scaled_log_avg_count
  FROM ({rows_sql}) t CROSS JOIN m)
SELECT *, CAST(network_incident AS DOUBLE) AS net_d, CAST(nagios_incident AS DOUBLE) AS nag_d,
       CAST(autosys_incident AS DOUBLE) AS aut_d FROM r
"""


MASS_CLOSURES_SQL = f"""
WITH r AS (SELECT *, coalesce(close_notes, 'no notes') AS note,
                  CAST(floor(epoch(time_opened)) AS BIGINT) AS s FROM ({FEATURES_SQL}) f WHERE label),
b AS (SELECT *, coalesce(s - lag(s) OVER (PARTITION BY note ORDER BY s) > 450, true) AS begins FROM r),
c AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY note ORDER BY s, NOT begins
                                               ROWS UNBOUNDED PRECEDING) AS closure FROM b)
SELECT note, min(time_opened) AS first_opened, max(time_opened) AS last_opened,
       count(*) AS incidents, count(DISTINCT number) AS numbers
FROM c GROUP BY note, closure
"""

MODEL_FEATURES_SQL = f"""
SELECT number, time_opened, label, net_d AS network_incident, nag_d AS nagios_incident,
       aut_d AS autosys_incident, scaled_log_avg_count,
       scaled_log_avg_count * net_d AS network_storm, scaled_log_avg_count * nag_d AS nagios_storm,
       scaled_log_avg_count * aut_d AS autosys_storm
FROM ({_inputs_sql(_TRAINING_SQL)}) i
"""

TRAIN_EVAL_SPLIT_SQL = f"""
WITH t AS ({_TRAINING_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY time_opened NULLS FIRST, number NULLS FIRST,
                                          close_notes NULLS FIRST, description NULLS FIRST) AS rn,
             count(*) OVER () AS n FROM t)
SELECT number, time_opened, close_notes, label, rn > n - n // 4 AS is_eval FROM r
"""

RECENT_FEATURES_SQL = f"""
WITH f AS ({FEATURES_SQL})
SELECT number, time_opened, network_incident, nagios_incident, autosys_incident, avg_count,
       close_count, minute_count, label
FROM f WHERE time_opened >= (SELECT max(time_opened) FROM f) - INTERVAL {RECENT_DAYS} DAY
"""

MONTH_ROWS_SQL = f"SELECT * FROM incidents WHERE ym_opened = '{SCORING_MONTH}'"


def batch_scoring_sql(month: str = SCORING_MONTH, weights: Mapping[str, float] | None = None,
                      intercept: float = DEFAULT_INTERCEPT) -> str:
    w = dict(weights or DEFAULT_WEIGHTS)
    month_rows_sql = (f"(SELECT number, opened_at, description, coalesce(close_notes, '{NO_NOTES}') "
                      f"AS close_notes FROM incidents WHERE ym_opened = '{month}')")
    feats = _features_sql(month_rows_sql, "epoch_us(opened_at)", 1_000_000)
    z = (f"{intercept!r} + {w['network_incident']!r} * net_d + {w['nagios_incident']!r} * nag_d"
         f" + {w['autosys_incident']!r} * aut_d + {w['scaled_log_avg_count']!r} * scaled_log_avg_count"
         f" + {w['network_storm']!r} * scaled_log_avg_count * net_d"
         f" + {w['nagios_storm']!r} * scaled_log_avg_count * nag_d"
         f" + {w['autosys_storm']!r} * scaled_log_avg_count * aut_d")
    return f"""
SELECT DISTINCT number, time_opened, close_notes, network_incident, nagios_incident,
       autosys_incident, close_count, minute_count, avg_count, p AS probability,
       p >= 0.5 AS predicted_label
FROM (SELECT *, 1.0 / (1.0 + exp(-({z}))) AS p FROM ({_inputs_sql(feats)}) i) s
"""


BATCH_SCORING_SQL = batch_scoring_sql()
