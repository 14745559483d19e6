"""Logistic regression with the scaling stored alongside, penalty search, scoring.

The model is a ``PipelineModel``: a ``SQLTransformer`` holding the training
moments as literals (so serving scales with the training mean and deviation,
not with those of the batch being scored), a ``VectorAssembler`` and the
fitted ``LogisticRegressionModel``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def l2_grid(trials: int = 10, lo: float = 0.1, hi: float = 100.0) -> list[float]:
    """Log-spaced penalties from ``lo`` to ``hi``: ``lo * (hi/lo)^(k/(trials-1))``."""
    if trials == 1:
        return [lo]
    step = math.log10(hi / lo) / (trials - 1)
    return [lo * 10 ** (k * step) for k in range(trials)]


def _regression(features: Sequence[str], label: str, l2: float, n_train: int) -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol=label,
                              regParam=l2 / max(n_train, 1), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=100)


def _assembled(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    asm = VectorAssembler(inputCols=list(features), outputCol="_features")
    return asm.transform(df.withColumn(label, F.col(label).cast("double")))


def tune_l2(train: DataFrame, evaluation: DataFrame, features: Sequence[str], label: str,
            grid: Sequence[float], parallelism: int = 4) -> list[tuple[float, float | None]]:
    """Fit one regression per penalty on ``train``; ROC AUC of each on ``evaluation``.

    The AUC is null when the evaluation rows hold a single class (it is undefined
    there). Inputs should be materialised (checkpointed) first: every fit passes
    over them.
    """
    tr = _assembled(train, features, label)
    ev = _assembled(evaluation, features, label)
    n = tr.count()
    classes = ev.select(label).distinct().count()
    scorer = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label,
                                           metricName="areaUnderROC")

    def trial(l2: float) -> tuple[float, float | None]:
        model = _regression(features, label, l2, n).fit(tr)
        if classes < 2:
            return l2, None
        preds = model.transform(ev).withColumn("probability", vector_element("probability", 1))
        return l2, float(scorer.evaluate(preds))

    with ThreadPool(max(1, min(parallelism, len(grid)))) as pool:
        return pool.map(trial, list(grid))


def vector_element(col: str, i: int) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))[i]


def scaling_sql(source: str, target: str, mean: float, std: float | None,
                flags: Sequence[str]) -> str:
    """SELECT that adds the scaled feature and its interactions with each flag."""
    if std is None or std == 0 or (isinstance(std, float) and math.isnan(std)):
        scaled = "CAST(0.0 AS DOUBLE)"
    else:
        scaled = f"(ln({source} + 1) - ({mean!r})) / ({std!r})"
    parts = ["*", f"{scaled} AS {target}"]
    for flag in flags:
        parts.append(f"CAST({flag} AS DOUBLE) * ({scaled}) AS {flag.replace('_incident', '')}_storm")
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def fit_classifier(df: DataFrame, features: Sequence[str], label: str, l2: float,
                   scaler: SQLTransformer | None = None) -> PipelineModel:
    """Pipeline (optional scaler → assembler → regression) fitted on ``df``."""
    n = df.count()
    stages = [scaler] if scaler is not None else []
    stages += [VectorAssembler(inputCols=list(features), outputCol="_features"),
               _regression(features, label, l2, n)]
    return Pipeline(stages=stages).fit(df.withColumn(label, F.col(label).cast("double")))


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept)),
            *[(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]]


def predict(model: PipelineModel, df: DataFrame, name: str = "predicted_label",
            threshold: float = 0.5) -> DataFrame:
    """Input columns plus ``name`` = probability of the positive class >= ``threshold``."""
    scored = model.transform(df)
    p = vector_element("probability", 1)
    return scored.withColumn(name, p >= F.lit(threshold)).select(*df.columns, name)


def prediction_quality(model: PipelineModel, df: DataFrame, label: str, threshold: float = 0.5
                       ) -> tuple[int, int, float | None]:
    """Rows predicted positive, those of them that are, and the area under the ROC curve.

    The area is exact (no bins), and null if the rows have one label only.
    """
    scored = model.transform(df).select(
        F.col(label).cast("double").alias("label"), vector_element("probability", 1).alias("p"))
    positive = F.col("p") >= threshold
    predicted, hits, labels = scored.agg(
        F.count_if(positive), F.count_if(positive & (F.col("label") == 1)),
        F.count_distinct("label")).first()
    area = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", numBins=0)
    return predicted, hits, float(area.evaluate(scored)) if labels == 2 else None


def linear_probability(weights: dict[str, float], intercept: float) -> Column:
    """``1 / (1 + exp(-(intercept + sum(w * x))))`` as a Column expression."""
    z = F.lit(float(intercept))
    for feature, w in weights.items():
        z = z + F.lit(float(w)) * F.col(feature).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def _score_batches(batches, features: Sequence[str], client_factory: Callable, batch_size: int):
    import pandas as pd

    client = client_factory()
    for pdf in batches:
        values: list = []
        for start in range(0, len(pdf), batch_size):
            chunk = pdf.iloc[start:start + batch_size]
            instances = chunk[list(features)].to_dict(orient="records")
            replies = client(instances)
            if len(replies) != len(instances):
                raise RuntimeError("scorer returned a different number of predictions")
            values.extend([list(map(str, r)) if r is not None else None for r in replies])
        out = pdf.copy()
        out["predicted_values"] = pd.Series(values, index=pdf.index, dtype=object)
        yield out


def score_rows(df: DataFrame, features: Sequence[str], client_factory: Callable,
               batch_size: int = 100) -> DataFrame:
    """Send feature records to an external scorer and add ``predicted_values``.

    ``client_factory()`` is called once per task and returns a callable taking a
    list of feature dicts and returning one list of predicted labels per record.
    Requests are batched; an error fails the task (and, after retries, the job).
    The partition count bounds the number of concurrent clients.
    """
    schema = T.StructType(df.schema.fields + [
        T.StructField("predicted_values", T.ArrayType(T.StringType()))])
    return df.mapInPandas(
        lambda it: _score_batches(it, features, client_factory, batch_size), schema)
