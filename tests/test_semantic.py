"""query_metrics gives the same answers as the dedicated jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans.semantic import query_metrics


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def models(spark, small_folder):
    return jobs.models(spark, small_folder)


def test_saved_query_by_month_and_geography(spark, small_folder, models):
    got = query_metrics(models, ["total_revenue", "order_count", "avg_order_value"], ["metric_time__month", "geography"])
    expected = jobs.revenue_by_geography(spark, small_folder).withColumn("order_month", F.col("order_month").cast("date"))
    assert rows(got) == rows(expected)


def test_two_models_side_by_side(spark, small_folder, models):
    got = query_metrics(models, ["total_revenue", "active_customers", "avg_ltv"], ["geography"])
    assert rows(got) == rows(jobs.metrics_multi_model(spark, small_folder))


def test_entity_join_and_ratio(spark, small_folder, models):
    got = query_metrics(
        models, ["total_revenue", "active_customers", "avg_ltv", "revenue_per_customer"], ["customer__ltv_segment"]
    )
    assert rows(got) == rows(jobs.customer_segment_performance(spark, small_folder))


def test_where_and_range(spark, small_folder, models):
    got = query_metrics(
        models, ["total_revenue", "order_count"], ["metric_time__month"],
        where="geography = 'EMEA' AND customer_tier = 'enterprise'",
    )
    expected = jobs.metrics_where(spark, small_folder).withColumn("order_month", F.col("order_month").cast("date"))
    assert rows(got) == rows(expected)
    ranged = query_metrics(models, ["total_revenue", "order_count"], ["metric_time__day"], start="2025-01-01", end="2025-03-31")
    assert rows(ranged) == rows(jobs.metrics_time_range(spark, small_folder))


def test_quarter_grain_and_product_metrics(spark, small_folder, models):
    got = query_metrics(models, ["total_revenue", "order_count"], ["order__order_date__quarter"])
    assert rows(got) == rows(jobs.metrics_by_time_grain(spark, small_folder))
    cats = query_metrics(models, ["product_revenue", "units_sold"], ["category_name"])
    assert rows(cats) == rows(jobs.product_category_revenue(spark, small_folder))


def test_time_metrics_and_unreachable_dimension(spark, small_folder, models):
    growth = query_metrics(models, ["revenue_mom_growth"], ["metric_time__month"])
    expected = jobs.metric_revenue_mom_growth(spark, small_folder).withColumn(
        "metric_time__month", F.col("metric_time__month").cast("date")
    )
    assert rows(growth) == rows(expected)
    ytd = query_metrics(models, ["revenue_ytd"], ["metric_time__day"], start=dt.date(2025, 1, 1))
    assert rows(ytd) == rows(jobs.metric_revenue_ytd(spark, small_folder).where("metric_time__day >= DATE'2025-01-01'"))
    with pytest.raises(ValueError):
        query_metrics(models, ["active_customers"], ["order__status"])
    with pytest.raises(ValueError):
        query_metrics(models, ["product_revenue"], ["geography"])


def test_single_row_without_grouping(spark, small_folder, models):
    got = query_metrics(models, ["total_revenue", "order_count", "active_customers"]).collect()
    kpis = jobs.executive_kpis(spark, small_folder).first()
    assert len(got) == 1
    assert (got[0].total_revenue, got[0].order_count, got[0].active_customers) == (
        kpis.total_revenue, kpis.order_count, kpis.active_customers)


def test_cumulative_metrics_by_dimension(spark, models):
    per_geo = query_metrics(models, ["revenue_ytd"], ["metric_time__day", "geography"])
    total = {r.metric_time__day: r.revenue_ytd for r in query_metrics(models, ["revenue_ytd"], ["metric_time__day"]).collect()}
    summed = {}
    for r in per_geo.collect():
        if r.revenue_ytd is not None:
            summed[r.metric_time__day] = summed.get(r.metric_time__day, 0) + r.revenue_ytd
    assert {d: v for d, v in total.items() if v is not None} == summed
    days = per_geo.select("metric_time__day").distinct().count()
    groups = per_geo.select("geography").distinct().count()
    assert per_geo.count() == days * groups
    trailing = query_metrics(models, ["revenue_trailing_3m"], ["metric_time__day", "geography"])
    assert trailing.count() == days * groups


def test_where_on_a_customer_attribute(spark, small_folder, models):
    got = query_metrics(models, ["total_revenue"], ["customer__ltv_segment"], where="customer__ltv_segment = 'champion'")
    all_segments = {r.customer__ltv_segment: r.total_revenue for r in query_metrics(models, ["total_revenue"], ["customer__ltv_segment"]).collect()}
    assert [tuple(r) for r in got.collect()] == [("champion", all_segments["champion"])]


def test_cumulative_metric_at_month_grain_takes_the_last_day(spark, models):
    daily = {r.metric_time__day: r.revenue_ytd for r in query_metrics(models, ["revenue_ytd"], ["metric_time__day"]).collect()}
    monthly = query_metrics(models, ["revenue_ytd"], ["metric_time__month"]).collect()
    assert monthly
    for r in monthly:
        in_month = [d for d in daily if d.year == r.metric_time__month.year and d.month == r.metric_time__month.month]
        assert r.revenue_ytd == daily[max(in_month)]
    first = query_metrics(models, ["revenue_ytd"], ["metric_time__month"], period_agg="first").collect()
    for r in first:
        in_month = [d for d in daily if d.year == r.metric_time__month.year and d.month == r.metric_time__month.month]
        assert r.revenue_ytd == daily[min(in_month)]


def test_models_as_sql_views(spark, small_folder, models):
    models.register_views(("fct_orders", "fct_revenue_by_region"))
    via_sql = spark.sql(
        "SELECT geography, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue "
        "FROM fct_revenue_by_region GROUP BY geography"
    )
    direct = query_metrics(models, ["total_revenue"], ["geography"])
    got = {r.geography: r.total_revenue for r in via_sql.collect()}
    expected = {r.geography: r.total_revenue for r in direct.collect()}
    assert got == expected
    assert spark.sql("SELECT count(*) AS n FROM fct_orders").first().n == models.fct_orders.count()
