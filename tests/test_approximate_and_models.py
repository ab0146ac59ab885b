"""Sketch-based results against exact brute force, and the churn model against a held-out split."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import analytics, churn_model
from ledgerline.plans.models import ShopModels
from ledgerline.sources.tables import RawTables


def test_approx_customers_within_tolerance(spark, small_folder):
    orders = ShopModels(RawTables(spark, small_folder)).fct_orders
    exact = {
        (r.order_month, r.geography): r.n
        for r in orders.where("is_completed").groupBy("order_month", "geography")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    approx = {(r.order_month, r.geography): r.approx_customers
              for r in analytics.approx_customers_by_region_month(orders).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        allowed = 1 if n < 100 else math.ceil(0.05 * n)
        assert abs(approx[k] - n) <= allowed, (k, n, approx[k])


def test_quantiles_are_values_near_target_ranks(spark, small_folder):
    orders = ShopModels(RawTables(spark, small_folder)).fct_orders
    values = {}
    for r in orders.where("is_completed AND order_revenue IS NOT NULL").select("geography", "order_revenue").collect():
        values.setdefault(r.geography, []).append(r.order_revenue)
    for r in analytics.order_value_quantiles_by_geography(orders).collect():
        vals = sorted(values[r.geography])
        n = len(vals)
        assert r.n_orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (r.geography, q)


def test_churn_model_ranks_held_out_customers(spark):
    import datetime as dt

    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from conftest import data_dir

    mm = jobs.models(spark, data_dir("sf0.01"))
    train_day = dt.date(2026, 12, 31) - dt.timedelta(days=90)
    # a fixed input to the random split, so train and test are disjoint
    data = churn_model.training_set(mm.raw.customers, mm.int_orders_enriched, train_day).orderBy("customer_id").cache()
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = churn_model.fit(train)
    scored = churn_model.score(model, test).join(test.select("customer_id", "label"), "customer_id")
    rows = scored.collect()
    accuracy = sum((r.churn_probability >= 0.5) == (r.label == 1.0) for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), len(rows) - sum(r.label for r in rows)) / len(rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    data.unpersist()
    assert auc > 0.55
    assert accuracy >= majority


def test_churn_propensity_scores_every_customer(spark, small_folder):
    out = jobs.churn_propensity_model(spark, small_folder)
    n_customers = RawTables(spark, small_folder).customers.select("customer_id").distinct().count()
    rows = out.collect()
    assert len(rows) == n_customers
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
