"""Predict 30-day reorders from past labelled orders with Spark ML.

Features use only clean-model columns and the history before each order:
lateness, minutes, amount, area, guest and unknown-customer flags, and the
customer's number of earlier orders and days since the previous one. History counts come from a
per-customer-day table, so a shared guest account never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin import storage

LABEL = "reordered_within_30_days"


def history_features(clean: DataFrame) -> DataFrame:
    """Adds prior_orders (orders on earlier days) and days_since_prev per order."""
    daily = (
        clean.where(F.col("order_date").isNotNull())
        .groupBy(F.col("customer_id").alias("_customer"), F.col("order_date").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("_customer").orderBy("_day")
    daily = daily.select(
        "_customer",
        "_day",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("prior_orders"),
        F.datediff("_day", F.lag("_day").over(w)).alias("days_since_prev"),
    )
    same_day = F.col("customer_id").eqNullSafe(F.col("_customer")) & (F.col("order_date") == F.col("_day"))
    return clean.join(daily, same_day, "left").drop("_customer", "_day")


def predict_reorder(
    clean: DataFrame,
    train_before: dt.date = dt.date(2026, 3, 1),
    score_from: dt.date = dt.date(2026, 3, 1),
    score_to: dt.date = dt.date(2026, 5, 31),
) -> DataFrame:
    """Fit on labelled orders before ``train_before``; score labelled orders in the window.

    Returns order_id, customer_id, order_date and p_reorder for scored rows. The
    orders and their features are stored once: fitting reads them several times, and
    would otherwise work out all histories again, and keep their shuffles on disk, each time.
    """
    labelled = storage.snapshot(clean.where(F.col("order_date").isNotNull() & F.col(LABEL).isNotNull()))
    used = (F.col("order_date") < F.lit(train_before)) | F.col("order_date").between(F.lit(score_from), F.lit(score_to))
    feats = storage.snapshot(history_features(labelled).where(used))
    train = feats.where(F.col("order_date") < F.lit(train_before))
    score = feats.where(F.col("order_date").between(F.lit(score_from), F.lit(score_to)))

    def prepare(df: DataFrame) -> DataFrame:
        return df.select(
            "order_id",
            "customer_id",
            "order_date",
            F.col(LABEL).cast("double").alias("label"),
            F.col("is_late").cast("double").alias("is_late"),
            F.coalesce(F.col("delivery_minutes"), F.lit(0)).cast("double").alias("minutes"),
            F.col("delivery_minutes").isNull().cast("double").alias("minutes_missing"),
            F.coalesce(F.col("amount_inr"), F.lit(0.0)).alias("amount"),
            F.coalesce(F.col("area"), F.lit("?")).alias("area_key"),
            F.coalesce(F.col("customer_id") == "GUEST", F.lit(False)).cast("double").alias("guest"),
            F.col("customer_id").isNull().cast("double").alias("no_customer"),
            F.log1p(F.coalesce(F.col("prior_orders"), F.lit(0)).cast("double")).alias("log_prior"),
            F.coalesce(F.col("days_since_prev"), F.lit(400)).cast("double").alias("gap"),
        )

    train_x = prepare(train)
    score_x = prepare(score)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="area_key", outputCol="area_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["area_ix"], outputCols=["area_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[
                    "is_late", "minutes", "minutes_missing", "amount", "guest", "no_customer",
                    "log_prior", "gap", "area_vec",
                ],
                outputCol="features",
            ),
            LogisticRegression(maxIter=20, regParam=0.001),
        ]
    )
    # A fitted model holds on to its session, which can't travel to tasks once it has observed any
    # query; a stored model doesn't.
    path = storage.run_folder(clean.sparkSession, "reorder_model")
    pipeline.fit(train_x).write().save(path)
    scored = PipelineModel.load(path).transform(score_x)
    return scored.select(
        "order_id",
        "customer_id",
        "order_date",
        vector_to_array("probability")[1].alias("p_reorder"),
    )
