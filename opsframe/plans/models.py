"""Learned models over the cleaned tables, trained and scored with Spark MLlib.

Both jobs hold out part of the rows, fit an MLlib pipeline on the rest and
return one row of held-out error next to a baseline that always predicts the
training mean, so a reader sees at once whether the model learned anything.

* Repair time of a maintenance operation from its vehicle system, task text,
  work-order class and unit (Huber-loss linear regression: a few very long
  repairs do not dominate the fit).
* Weekly refusals of a hospital service from service, month, event, beds and
  demand (gradient-boosted trees: refusals are a non-linear function of demand
  against capacity).  The last weeks are held out, as for a real forecast.

Feature extraction and training run as Spark jobs over the partitions of the
input.  Categories are hashed, so vectors keep their length however many units
or services there are, and no list of them is held in the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, HashingTF, Imputer, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.plans import fleet
from opsframe.session import storage_root

HOLDOUT_FRACTION = 0.2
SEED = 42
CATEGORY_FEATURES = 1 << 12


def _split(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deterministic split on a hash of ``key``: the same row always lands on the same side.

    The input is first checkpointed to the session's checkpoint folder: every
    pipeline stage scans the training rows again, and the checkpoint keeps
    them from recomputing the cleaning job each time (and survives the loss
    of an executor, unlike a cache).
    """
    storage_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(1000))
    held_out = bucket < int(HOLDOUT_FRACTION * 1000)
    return df.where(~held_out), df.where(held_out)


def _metrics(model_name: str, scored: DataFrame, train: DataFrame, label: str) -> DataFrame:
    mean_label = train.agg(F.avg(label)).first()[0]
    err = F.col("prediction") - F.col(label)
    base = F.lit(mean_label) - F.col(label)
    return scored.agg(
        F.lit(model_name).alias("model"),
        F.lit(train.count()).alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        F.avg(F.abs(base)).alias("baseline_mae"),
    )


MISSING = "(missing)"


def _norm_text(c: str):
    """Lower-cased, trimmed category text; NULL and empty become one ``MISSING`` level."""
    text = F.lower(F.trim(F.col(c)))
    return F.when(text.isNull() | (text == ""), F.lit(MISSING)).otherwise(text)


def repair_time_model(c: DataFrame) -> DataFrame:
    """Fit and evaluate a repair-time model on the cleaned maintenance log."""
    label = fleet.TIME
    data = c.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias(label),
        _norm_text(fleet.SYSTEM).alias("system"), _norm_text("clase_otm").alias("order_class"),
        _norm_text("equipo").alias("unit"), F.coalesce(F.col("glosa"), F.lit("")).alias("task"),
        "equipo", "numero_otm", "operacion", "fecha")
    train, test = _split(data, ["equipo", "numero_otm", "operacion", "fecha"])
    stages = [FeatureHasher(inputCols=["system", "order_class", "unit"], outputCol="category_vec",
                            numFeatures=CATEGORY_FEATURES),
              RegexTokenizer(inputCol="task", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                              toLowercase=True),
               HashingTF(inputCol="words", outputCol="task_vec", numFeatures=1 << 12),
               VectorAssembler(inputCols=["category_vec", "task_vec"],
                               outputCol="features"),
               LinearRegression(featuresCol="features", labelCol=label, loss="huber",
                                regParam=0.01, maxIter=50)]
    model = Pipeline(stages=stages).fit(train)
    return _metrics("huber_linear_regression", model.transform(test), train, label)


def refusal_forecast(sw: DataFrame) -> DataFrame:
    """Fit a weekly refusals model on the services table and test it on the last weeks.

    A missing month, number of beds or demand takes the median of the training
    weeks, and a flag tells the model that it was missing.
    """
    label = "patients_refused"
    storage_root(sw.sparkSession)
    numbers = {"month": F.col("month"), "beds": F.col("available_beds"), "demand": F.col("patients_request"),
               "excess": F.col("patients_request") - F.col("available_beds")}
    data = sw.where(F.col(label).isNotNull() & F.col("week").isNotNull()).select(
        F.col(label).cast("double").alias(label), "week",
        _norm_text("service").alias("service"), _norm_text("event").alias("event"),
        *[value.cast("double").alias(name) for name, value in numbers.items()],
        *[value.isNull().cast("double").alias(f"no_{name}") for name, value in numbers.items()]).checkpoint()
    last_trained = data.agg(F.percentile("week", 1 - HOLDOUT_FRACTION)).first()[0]
    train, test = data.where(F.col("week") <= last_trained), data.where(F.col("week") > last_trained)
    filled = [f"{name}_filled" for name in numbers]
    stages = [Imputer(inputCols=list(numbers), outputCols=filled, strategy="median"),
              FeatureHasher(inputCols=["service", "event"], outputCol="category_vec", numFeatures=128),
              VectorAssembler(inputCols=[*filled, *[f"no_{name}" for name in numbers], "category_vec"],
                              outputCol="features"),
              GBTRegressor(featuresCol="features", labelCol=label, maxIter=40, maxDepth=4,
                           seed=SEED)]
    model = Pipeline(stages=stages).fit(train)
    return _metrics("gradient_boosted_trees", model.transform(test), train, label)
