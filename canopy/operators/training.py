"""Training rounds: fit, save and test every model, then make the new ones active.

A model is saved before the history names it, and the history changes for all
models of a round at once.  So a reader of the history always finds exactly one
active version per model, and its files are there.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import ml
from canopy.operators.common import DEFAULT_AS_OF, ts_lit
from canopy.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """How to train a model: ``examples`` marks the training part, ``train`` takes them and returns the model first."""
    examples: Callable[[DataFrame], DataFrame]
    train: Callable[[DataFrame], tuple]
    features: list[str]
    classes: bool = False


RECIPES = {
    "yield_forest": Recipe(ml.yield_examples, ml.fit_yield_model, ml.YIELD_FEATURES),
    "quality_classifier": Recipe(ml.quality_examples, ml.fit_quality_model, ml.QUALITY_FEATURES, classes=True),
    "harvest_regressor": Recipe(ml.harvest_examples, ml.fit_harvest_model, ml.HARVEST_FEATURES),
}

METRICS = ["accuracy", "precision_score", "recall_score", "f1_score", "rmse", "r2_score"]


def test_metrics(scored: DataFrame, classes: bool) -> dict[str, float]:
    """Metrics of ``scored`` (label, prediction): macro means over the grades, or errors."""
    if not classes:
        error = RegressionEvaluator(labelCol="label", predictionCol="prediction")
        return {"rmse": error.setMetricName("rmse").evaluate(scored), "r2_score": error.setMetricName("r2").evaluate(scored)}
    report = ml.classification_report(scored).where(F.col("predicted").isNull()).groupBy("metric").agg(F.avg("value"))
    means = dict(report.collect())
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    return {"accuracy": accuracy.evaluate(scored), "precision_score": means["precision"],
            "recall_score": means["recall"], "f1_score": means["macro_f1"]}


def active_version(history: DataFrame, name: str) -> str | None:
    """The version of a model that is in use: of several, the newest."""
    rows = history.where((F.col("model_name") == name) & (F.col("is_active") == 1))
    return rows.agg(F.max(F.struct("timestamp", "model_version"))["model_version"]).first()[0]


def load_active(spark: SparkSession, history: Store, folder: str, name: str) -> PipelineModel:
    """The saved model that the history names as active."""
    return PipelineModel.load(f"{folder}/{name}/{active_version(history.read([name]), name)}")


def retrain(wide: DataFrame, history: Store, folder: str, as_of=DEFAULT_AS_OF,
            recipes: dict[str, Recipe] | None = None) -> DataFrame:
    """Retrain all models on ``wide``, save them under ``folder`` and activate them.

    ``history`` is a table by ``model_name``.  Models are measured on their test part,
    as loaded from their files.  Where a training fails, its error is logged, the
    old version stays active, and the new version and metrics are null.
    """
    spark, rows, results = wide.sparkSession, [], []
    before = history.read()
    for name, recipe in (recipes or RECIPES).items():
        start, replaced = time.time(), active_version(before, name)
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}"
        try:
            with ml.kept_examples(recipe.examples(wide)) as examples:
                path = f"{folder}/{name}/{version}"
                recipe.train(examples)[0].save(path)
                model = PipelineModel.load(path)
                metrics = test_metrics(model.transform(examples.where("NOT is_train")), recipe.classes)
                sizes = dict(examples.groupBy("is_train").count().collect())
        except Exception:
            log.exception("training of %s failed; version %s stays active", name, replaced)
            results.append((name, None, None, replaced, None, None, None, None))
            continue
        results.append((name, version, sum(sizes.values()), replaced,
                        *[metrics.get(m) for m in ("rmse", "r2_score", "accuracy", "f1_score")]))
        # Regression metrics of a classifier are stored as 0, and grade metrics of a regressor as null.
        stored = {"rmse": 0.0, "r2_score": 0.0} | metrics
        rows.append((name, version, *[stored.get(m) for m in METRICS], sizes.get(True, 0), time.time() - start,
                     json.dumps({"features": recipe.features})))
    if rows:
        columns = "model_name string, model_version string, " + "".join(f"{m} double, " for m in METRICS)
        new = spark.createDataFrame(rows, columns + "training_samples long, training_duration_sec double, hyperparameters_json string")
        new = new.withColumns({"timestamp": ts_lit(as_of), "deployed_at": ts_lit(as_of), "is_active": F.lit(1)})
        names = [r[0] for r in rows]
        retired = history.read(names).withColumn("is_active", F.lit(0))
        history.write(retired.unionByName(new), replace=names)
    return spark.createDataFrame(results, "model_name string, model_version string, examples long, replaced_version string, "
                                 "rmse double, r2_score double, accuracy double, f1_score double")
