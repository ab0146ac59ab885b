"""Churn propensity: a logistic regression on the churn features, trained point-in-time.

Training rows are the features as of ``as_of - horizon`` labelled by whether
the customer placed no completed order in the following ``horizon`` days;
the fitted model then scores the features as of ``as_of``. Fitting and
scoring are Spark ML stages, distributed over the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import as_date
from ledgerline.plans.analytics import churn_features, churn_labels

HORIZON_DAYS = 90
FEATURES = (
    "orders_total",
    "revenue_total",
    "orders_3m",
    "revenue_3m",
    "days_since_last_order",
    "tenure_days",
    "has_ordered",
)


def model_inputs(features: DataFrame) -> DataFrame:
    """Numeric model inputs; a customer who never ordered gets recency = tenure and a 0 flag."""
    never = F.col("days_since_last_order").isNull()
    tenure = F.coalesce(F.col("tenure_days"), F.lit(0))
    return features.select(
        "customer_id",
        F.col("orders_total").cast("double").alias("orders_total"),
        F.col("revenue_total").cast("double").alias("revenue_total"),
        F.col("orders_3m").cast("double").alias("orders_3m"),
        F.col("revenue_3m").cast("double").alias("revenue_3m"),
        F.coalesce(F.col("days_since_last_order"), tenure).cast("double").alias("days_since_last_order"),
        tenure.cast("double").alias("tenure_days"),
        F.when(never, 0.0).otherwise(1.0).alias("has_ordered"),
    )


def training_set(raw_customers: DataFrame, int_orders_enriched: DataFrame, as_of: str | dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Features as of ``as_of`` with label 1.0 when no completed order follows within the horizon.

    Only customers who had signed up by ``as_of`` are in it.
    """
    feats = model_inputs(churn_features(raw_customers, int_orders_enriched, as_of)).where("tenure_days >= 0")
    buyers = churn_labels(int_orders_enriched, as_of, horizon_days)
    return feats.join(buyers, "customer_id", "left").withColumn(
        "label", F.when(F.col("_bought"), 0.0).otherwise(1.0)
    ).drop("_bought")


def fit(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """customer_id, churn_probability (probability of no completed order within the horizon)."""
    scored = model.transform(inputs)
    return scored.select(
        "customer_id",
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
    )


def churn_propensity(
    raw_customers: DataFrame, int_orders_enriched: DataFrame, as_of: str | dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Train on the horizon before ``as_of`` and score every customer as of ``as_of``."""
    day = as_date(as_of)
    train_day = day - dt.timedelta(days=horizon_days)
    train = training_set(raw_customers, int_orders_enriched, train_day, horizon_days)
    model = fit(train)
    current = model_inputs(churn_features(raw_customers, int_orders_enriched, day))
    return score(model, current).select(
        "customer_id",
        "churn_probability",
        (F.col("churn_probability") >= 0.5).alias("likely_to_churn"),
    )
