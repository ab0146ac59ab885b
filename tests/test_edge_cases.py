"""Small hand-built shop with worked-out expected values for the rules most likely to go wrong.

as_of is 2025-04-01, so the 90-day recency cutoff is 2025-01-01 00:00.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metrics as m
from ledgerline.plans.models import ShopModels
from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.tables import RawTables

AS_OF = dt.date(2025, 4, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def shop(spark):
    regions = [("r1", "Region One", "emea", "r1a"), ("r2", "Region Two ", "EMEA", None), ("r3", "Region Three", "AMER", "r3a")]
    # made-up customers for the test
    customers = [
        (1, "Ana", "One", "ANA@X.example", "Co1", "DE", "r1", "Enterprise", ts("2024-01-01 00:00")),
        (2, "Bo", "Two", "bo@x.example", None, "FR", "r2", "growth", ts("2024-01-02 00:00")),
        (3, "Cy", "Three", "cy@x.example", "Co3", "DE", "r1", "starter", ts("2024-01-03 00:00")),
        (4, "Di", "Four", "di@x.example", "Co4", "US", "r3", "STARTER", ts("2024-01-04 00:00")),
        (5, "Ed", "Five", "ed@x.example", "Co5", "US", "r3", "growth", ts("2024-01-05 00:00")),
        (6, "Fay", None, "fay@x.example", "Co6", None, "zz", "trial", ts("2024-01-06 00:00")),
    ]
    products = [
        (1, "Storage", 1, D("100.00"), "S1", True),
        (2, "Compute", 1, D("10.00"), "S2", True),
        (3, "Free tier", 1, D("0.00"), "S3", True),
        (4, "Legacy", 9, D("5.00"), "S4", False),
    ]
    categories = [(1, "Storage, Compute & More", "a \"quoted\" description")]
    orders = [
        (10, 1, "COMPLETED", ts("2025-01-01 00:00"), ts("2025-01-02 00:00")),
        (11, 2, "completed", ts("2025-01-20 00:00"), ts("2025-01-21 00:00")),
        (12, 3, "completed", ts("2024-10-31 00:00"), ts("2024-11-01 00:00")),
        (13, 4, "completed", ts("2024-11-30 23:00"), ts("2024-12-01 00:00")),
        (14, 4, "completed", ts("2024-12-01 01:00"), ts("2024-12-02 00:00")),
        (15, 5, "completed", ts("2025-03-01 00:00"), ts("2025-03-02 00:00")),
        (16, 5, "completed", ts("2025-03-02 00:00"), ts("2025-03-03 00:00")),
        (17, 5, "completed", ts("2025-03-03 00:00"), ts("2025-03-04 00:00")),
        (18, 6, "returned", ts("2025-02-10 00:00"), ts("2025-02-11 00:00")),
    ]
    items = [
        (100, 10, 1, 100, D("100.00")),
        (101, 11, 1, 40, D("75.00")),
        (102, 12, 1, 50, D("100.00")),
        (103, 13, 1, 2, D("100.00")),
        (104, 13, 2, 5, D("10.00")),
        (105, 14, 2, 25, D("10.00")),
        (106, 15, 2, 1, D("10.00")),
        (107, 16, 2, 1, D("9.99")),
        (108, 18, 1, 1, D("100.00")),
    ]

    def df(name, rows):
        return spark.createDataFrame(rows, RAW_SCHEMAS[name])

    raw = RawTables.of(
        spark,
        raw_customers=df("raw_customers", customers),
        raw_orders=df("raw_orders", orders),
        raw_order_items=df("raw_order_items", items),
        raw_products=df("raw_products", products),
        raw_product_categories=df("raw_product_categories", categories),
        cloud_regions=df("cloud_regions", regions),
    )
    return ShopModels(raw, AS_OF)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_lifetime_value_and_segments(shop):
    clv = by_key(shop.fct_customer_lifetime_value, "customer_id")
    expected = {
        1: (1, D("10000.00"), D("10000.00"), D("12000.00"), "champion"),
        2: (1, D("3000.00"), D("3000.00"), D("3600.00"), "loyal"),
        3: (1, D("5000.00"), D("5000.00"), D("5000.00"), "loyal"),
        4: (2, D("500.00"), D("250.00"), D("500.00"), "potential"),
        5: (3, D("19.99"), D("10.00"), D("23.99"), "new"),
        6: (0, D("0.00"), D("0.00"), D("0.00"), "new"),
    }
    for cid, (n, rev, avg, score, seg) in expected.items():
        r = clv[cid]
        assert (r.total_orders, r.total_revenue, r.avg_order_value, r.ltv_score, r.ltv_segment) == (n, rev, avg, score, seg)
    assert clv[4].order_tenure_days == 1
    assert clv[6].full_name is None and clv[6].geography is None
    seg = by_key(shop.mart_customer_segments, "customer_id")
    flags = {cid: (r.marketing_segment, r.is_winback_candidate, r.is_upsell_candidate) for cid, r in seg.items()}
    assert flags == {
        1: ("champion", False, False),
        2: ("loyal", False, False),
        3: ("at_risk", True, False),
        4: ("potential", True, True),
        5: ("lapsed", False, False),
        6: ("never_purchased", False, False),
    }
    assert seg[3].last_order_date is None and seg[3].orders_last_90d == 0


def test_products_and_discounts(shop):
    perf = by_key(shop.fct_product_performance, "product_id")
    assert (perf[1].total_orders, perf[1].total_units_sold, perf[1].total_revenue, perf[1].avg_selling_price) == (
        4, 192, D("18200.00"), D("93.75"))
    assert (perf[2].total_orders, perf[2].total_units_sold, perf[2].total_revenue, perf[2].avg_selling_price) == (
        4, 32, D("319.99"), D("10.00"))
    assert perf[3].avg_selling_price is None and perf[3].total_revenue == D("0.00")
    rev = by_key(shop.fct_product_revenue, "product_id")
    assert rev[1].avg_discount_rate == D("0.062500")
    assert rev[2].avg_discount_rate == D("0.000000")
    assert rev[3].avg_discount_rate == D("0.000000")
    assert rev[4].avg_discount_rate is None and rev[4].category_name is None


def test_region_activation_recognition_and_pnl(shop):
    jan = [r for r in shop.mart_region_performance.collect() if r.order_month == ts("2025-01-01 00:00")]
    assert len(jan) == 2 and {r.geography for r in jan} == {"EMEA"}
    assert {r.activation_rate for r in jan} == {D("0.333333")}
    rec = by_key(shop.fct_revenue_recognised, "order_id")
    assert rec[17].recognised_revenue is None
    assert (rec[18].recognised_revenue, rec[18].returned_amount) == (D("0.00"), D("100.00"))
    pnl = [r for r in shop.fct_geography_pnl.collect() if r.aws_region == "r1" and r.order_month == ts("2025-01-01 00:00")]
    assert [(r.fiscal_quarter, r.prev_month_revenue, r.mom_growth_rate) for r in pnl] == [
        ("Q1 2025", D("5000.00"), D("1.000000"))
    ]


def test_time_metrics(shop):
    trailing = by_key(m.revenue_trailing_3m(shop.fct_orders), "metric_time__day")
    assert trailing[dt.date(2025, 1, 30)].revenue_trailing_3m == D("18500.00")
    assert trailing[dt.date(2025, 1, 31)].revenue_trailing_3m == D("13500.00")
    growth = by_key(m.revenue_mom_growth(shop.fct_orders), "metric_time__month")
    months = [ts(f"{y}-{mo:02d}-01 00:00") for y, mo in [(2024, 10), (2024, 11), (2024, 12), (2025, 1), (2025, 2), (2025, 3)]]
    assert [growth[x].revenue_mom_growth for x in months] == [
        None, D("-95.000000"), D("0.000000"), D("5100.000000"), D("-100.000000"), None
    ]
    ytd = by_key(m.revenue_ytd(shop.fct_orders), "metric_time__day")
    assert ytd[dt.date(2025, 1, 1)].revenue_ytd == D("10000.00")
    assert ytd[dt.date(2024, 12, 31)].revenue_ytd == D("5500.00")


def test_results_do_not_depend_on_session_time_zone(spark, shop):
    before = sorted(tuple(r) for r in shop.fct_revenue_by_region.collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(tuple(r) for r in shop.fct_revenue_by_region.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_left_joins_keep_every_order(shop):
    assert shop.fct_orders.count() == shop.stg_orders.count()
    assert shop.fct_orders.where(F.col("order_id") == 17).first().order_revenue is None


def test_revenue_reconciles_when_keys_are_intact(shop):
    from ledgerline.plans.analytics import reconcile_revenue

    rec = reconcile_revenue(
        shop.fct_customer_lifetime_value,
        shop.fct_revenue_by_region,
        shop.fct_product_performance,
        shop.fct_revenue_recognised,
        shop.fct_orders,
    ).collect()
    assert len(rec) == 5
    assert {r.completed_revenue for r in rec} == {D("18519.99")}
    assert {r.difference for r in rec} == {D("0.00")}


def test_results_do_not_depend_on_partition_count(spark, shop):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outputs.append(sorted(map(tuple, shop.mart_customer_segments.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert outputs[0] == outputs[1]
