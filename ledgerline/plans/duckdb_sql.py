"""Declarative SQL (DuckDB dialect) stating what the models, metrics and saved queries return.

Each constant is one self-contained query over the raw tables registered as
views under their own names. They serve as independent tests of the Spark
jobs: the same rules written a second way, declaratively. Division results
are rounded half away from zero with integer arithmetic, so no value passes
through floating point.
"""

from __future__ import annotations

from decimal import Decimal


def _div(num: str, den: str, k: int, num_scale: int = 2, den_scale: int = 0) -> str:
    """SQL for num / den rounded half away from zero to k places (NULL on a zero divisor)."""
    e = den_scale - num_scale + k
    n = f"CAST(round(({num}) * {10 ** num_scale}) AS HUGEINT)"
    b = f"CAST(round(({den}) * {10 ** den_scale}) AS HUGEINT)"
    if e >= 0:
        n = f"({n} * {10 ** e})"
    else:
        b = f"({b} * {10 ** (-e)})"
    q = f"(sign({n}) * sign({b}) * ((2 * abs({n}) + abs({b})) // (2 * abs({b}))))"
    unit = Decimal(1).scaleb(-k)
    return (
        f"(CASE WHEN ({den}) = 0 THEN NULL "
        f"ELSE CAST({q} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL({k + 1},{k})) END)"
    )


def _mean(col: str, k: int = 2, scale: int = 2) -> str:
    return _div(f"sum({col})", f"count({col})", k, scale, 0)


AS_OF = "2026-12-31"
CUTOFF_90D = "2026-10-02 00:00:00"

MODEL_CHAIN = f"""
stg_customers AS (
  SELECT customer_id, first_name, last_name,
         CASE WHEN first_name IS NULL OR last_name IS NULL THEN NULL
              ELSE first_name || ' ' || last_name END AS full_name,
         lower(email) AS email, company, country, aws_region,
         lower(customer_tier) AS customer_tier, created_at
  FROM raw_customers),
stg_orders AS (
  SELECT order_id, customer_id, lower(status) AS status, created_at, updated_at,
         coalesce(lower(status) = 'completed', false) AS is_completed,
         CAST(date_trunc('month', created_at) AS TIMESTAMP) AS order_month
  FROM raw_orders),
stg_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS line_total
  FROM raw_order_items),
stg_products AS (
  SELECT product_id, name AS product_name, category_id, price AS list_price, sku, is_active
  FROM raw_products),
stg_aws_regions AS (
  SELECT region_code, region_name, upper(geography) AS geography, primary_az FROM cloud_regions),
int_orders_enriched AS (
  SELECT o.order_id, o.customer_id, o.status, o.is_completed, o.created_at, o.updated_at, o.order_month,
         t.item_count, t.total_units, t.order_revenue
  FROM stg_orders o LEFT JOIN (
    SELECT order_id, count(order_item_id) AS item_count, CAST(sum(quantity) AS BIGINT) AS total_units,
           CAST(sum(line_total) AS DECIMAL(18,2)) AS order_revenue
    FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY order_id) t
  ON o.order_id = t.order_id),
int_customer_orders AS (
  SELECT c.customer_id, c.full_name, c.email, c.company, c.country, c.aws_region, c.customer_tier,
         c.created_at AS customer_since,
         CAST(coalesce(a.n, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(a.revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
         a.first_order_at, a.last_order_at,
         CAST(coalesce(a.avg_value, 0) AS DECIMAL(18,2)) AS avg_order_value,
         CAST(coalesce(date_diff('day', CAST(a.first_order_at AS DATE), CAST(a.last_order_at AS DATE)), 0) AS BIGINT)
           AS order_tenure_days
  FROM stg_customers c LEFT JOIN (
    SELECT customer_id, count(*) AS n, sum(order_revenue) AS revenue, {_mean("order_revenue")} AS avg_value,
           min(created_at) AS first_order_at, max(created_at) AS last_order_at
    FROM int_orders_enriched WHERE is_completed AND customer_id IS NOT NULL GROUP BY customer_id) a
  ON c.customer_id = a.customer_id),
dim_customers AS (
  SELECT c.customer_id, c.full_name, c.email, c.company, c.country, c.aws_region, r.region_name, r.geography,
         c.customer_tier, c.created_at AS customer_since
  FROM stg_customers c LEFT JOIN stg_aws_regions r ON c.aws_region = r.region_code),
fct_customer_lifetime_value AS (
  SELECT i.customer_id, i.full_name, i.email, i.company, i.country, i.aws_region, r.region_name, r.geography,
         i.customer_tier, i.customer_since, i.total_orders, i.total_revenue, i.avg_order_value,
         i.first_order_at, i.last_order_at, i.order_tenure_days,
         CAST(CASE WHEN i.last_order_at >= TIMESTAMP '{CUTOFF_90D}' THEN round(i.total_revenue * 1.2, 2)
                   ELSE i.total_revenue END AS DECIMAL(18,2)) AS ltv_score,
         CASE WHEN i.total_revenue >= 10000 THEN 'champion' WHEN i.total_revenue >= 3000 THEN 'loyal'
              WHEN i.total_revenue >= 500 THEN 'potential' ELSE 'new' END AS ltv_segment
  FROM int_customer_orders i LEFT JOIN stg_aws_regions r ON i.aws_region = r.region_code),
fct_orders AS (
  SELECT e.order_id, e.customer_id, d.full_name AS customer_name, d.company, d.aws_region, d.region_name,
         d.geography, d.customer_tier, e.status, e.is_completed, e.created_at AS order_date, e.order_month,
         e.item_count, e.total_units, CAST(e.order_revenue AS DECIMAL(12,2)) AS order_revenue
  FROM int_orders_enriched e LEFT JOIN dim_customers d ON e.customer_id = d.customer_id),
fct_revenue_by_region AS (
  SELECT order_month, geography, aws_region, region_name,
         count(DISTINCT customer_id) AS unique_customers, count(order_id) AS total_orders,
         CAST(sum(order_revenue) AS DECIMAL(12,2)) AS total_revenue,
         CAST({_mean("order_revenue")} AS DECIMAL(12,2)) AS avg_order_value,
         CAST({_div("sum(order_revenue)", "count(DISTINCT customer_id)", 2)} AS DECIMAL(12,2)) AS revenue_per_customer
  FROM fct_orders WHERE is_completed GROUP BY order_month, geography, aws_region, region_name),
dim_products AS (
  SELECT p.product_id, p.product_name, p.sku, p.category_id, c.name AS category_name, p.list_price, p.is_active
  FROM stg_products p LEFT JOIN raw_product_categories c ON p.category_id = c.category_id),
fct_product_performance AS (
  SELECT d.product_id, d.product_name, d.sku, d.category_name, d.list_price, d.is_active,
         CAST(coalesce(a.orders, 0) AS BIGINT) AS total_orders,
         CAST(coalesce(a.units, 0) AS BIGINT) AS total_units_sold,
         CAST(coalesce(a.revenue, 0) AS DECIMAL(12,2)) AS total_revenue,
         CAST(a.asp AS DECIMAL(10,2)) AS avg_selling_price
  FROM dim_products d LEFT JOIN (
    SELECT i.product_id, count(DISTINCT i.order_id) AS orders, sum(i.quantity) AS units,
           sum(i.line_total) AS revenue, {_mean("i.unit_price")} AS asp
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id AND o.is_completed
    WHERE i.product_id IS NOT NULL GROUP BY i.product_id) a
  ON d.product_id = a.product_id),
mart_customer_segments AS (
  SELECT v.customer_id, v.full_name, v.email, v.company, v.aws_region, v.region_name, v.geography,
         v.customer_tier, v.total_orders, v.total_revenue, v.ltv_segment, r.last_order_date,
         CAST(coalesce(r.n, 0) AS BIGINT) AS orders_last_90d,
         CASE WHEN v.ltv_segment = 'champion' AND coalesce(r.n, 0) > 0 THEN 'champion'
              WHEN v.ltv_segment IN ('champion', 'loyal') AND coalesce(r.n, 0) > 0 THEN 'loyal'
              WHEN v.ltv_segment IN ('champion', 'loyal') THEN 'at_risk'
              WHEN v.ltv_segment = 'potential' THEN 'potential'
              WHEN v.total_orders = 0 THEN 'never_purchased'
              ELSE 'lapsed' END AS marketing_segment,
         (coalesce(r.n, 0) = 0 AND v.total_revenue > 0) AS is_winback_candidate,
         (v.ltv_segment = 'potential' AND v.total_orders >= 2) AS is_upsell_candidate
  FROM fct_customer_lifetime_value v LEFT JOIN (
    SELECT customer_id, max(order_date) AS last_order_date, count(*) AS n FROM fct_orders
    WHERE is_completed AND order_date >= TIMESTAMP '{CUTOFF_90D}' AND customer_id IS NOT NULL
    GROUP BY customer_id) r
  ON v.customer_id = r.customer_id),
mart_region_performance AS (
  SELECT f.order_month, f.geography, f.total_orders, f.total_revenue, f.avg_order_value,
         f.unique_customers AS active_customers, g.n AS total_registered_customers,
         CAST({_div("f.unique_customers", "g.n", 6, 0, 0)} AS DECIMAL(18,6)) AS activation_rate
  FROM fct_revenue_by_region f LEFT JOIN (
    SELECT geography, count(*) AS n FROM dim_customers
    WHERE customer_id IS NOT NULL AND geography IS NOT NULL GROUP BY geography) g
  ON f.geography = g.geography),
fct_revenue_recognised AS (
  SELECT order_id, customer_id, customer_name, company, aws_region, region_name, geography, customer_tier,
         status, order_date, order_month, order_revenue,
         CASE WHEN status = 'completed' THEN order_revenue ELSE CAST(0 AS DECIMAL(12,2)) END AS recognised_revenue,
         CASE WHEN status = 'returned' THEN order_revenue ELSE CAST(0 AS DECIMAL(12,2)) END AS returned_amount,
         order_month AS finance_period
  FROM fct_orders),
fct_product_revenue AS (
  SELECT product_id, product_name, sku, category_name, list_price, total_orders, total_units_sold,
         total_revenue, avg_selling_price,
         CAST(CASE WHEN list_price > 0 THEN {_div("list_price - avg_selling_price", "list_price", 6, 2, 2)}
                   ELSE 0 END AS DECIMAL(18,6)) AS avg_discount_rate,
         total_revenue AS gross_revenue
  FROM fct_product_performance),
fct_geography_pnl AS (
  SELECT order_month, geography, aws_region, region_name, total_orders, total_revenue, avg_order_value,
         unique_customers,
         'Q' || CAST(quarter(order_month) AS VARCHAR) || ' ' || CAST(year(order_month) AS VARCHAR) AS fiscal_quarter,
         prev_month_revenue,
         CAST(CASE WHEN prev_month_revenue > 0
                   THEN {_div("total_revenue - prev_month_revenue", "prev_month_revenue", 6, 2, 2)} END
              AS DECIMAL(18,6)) AS mom_growth_rate
  FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY geography, aws_region
                                           ORDER BY order_month ASC NULLS FIRST) AS prev_month_revenue
        FROM fct_revenue_by_region) x)
"""


def _with(select: str) -> str:
    return f"WITH {MODEL_CHAIN.strip()}\n{select.strip()}\n"


def _model(name: str) -> str:
    return _with(f"SELECT * FROM {name}")


STG_CUSTOMERS = _model("stg_customers")
STG_ORDERS = _model("stg_orders")
STG_ORDER_ITEMS = _model("stg_order_items")
STG_PRODUCTS = _model("stg_products")
STG_AWS_REGIONS = _model("stg_aws_regions")
INT_ORDERS_ENRICHED = _model("int_orders_enriched")
INT_CUSTOMER_ORDERS = _model("int_customer_orders")
DIM_CUSTOMERS = _model("dim_customers")
DIM_PRODUCTS = _model("dim_products")
FCT_CUSTOMER_LIFETIME_VALUE = _model("fct_customer_lifetime_value")
FCT_ORDERS = _model("fct_orders")
FCT_REVENUE_BY_REGION = _model("fct_revenue_by_region")
FCT_PRODUCT_PERFORMANCE = _model("fct_product_performance")
MART_CUSTOMER_SEGMENTS = _model("mart_customer_segments")
MART_REGION_PERFORMANCE = _model("mart_region_performance")
FCT_REVENUE_RECOGNISED = _model("fct_revenue_recognised")
FCT_PRODUCT_REVENUE = _model("fct_product_revenue")
FCT_GEOGRAPHY_PNL = _model("fct_geography_pnl")

_COMPLETED_REVENUE = "CAST(coalesce(sum(CASE WHEN status = 'completed' THEN order_revenue END), 0) AS DECIMAL(18,2))"

METRIC_TOTAL_REVENUE = _with(
    "SELECT geography, CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(18,2)) AS total_revenue "
    "FROM fct_orders WHERE status = 'completed' GROUP BY geography"
)
METRIC_ORDER_COUNT = _with(
    "SELECT geography, count(DISTINCT order_id) AS order_count FROM fct_orders GROUP BY geography"
)
METRIC_AVG_ORDER_VALUE = _with(
    f"SELECT geography, CAST({_mean('order_revenue')} AS DECIMAL(18,2)) AS avg_order_value "
    "FROM fct_orders GROUP BY geography"
)
METRIC_ACTIVE_CUSTOMERS = _with(
    "SELECT geography, count(DISTINCT customer_id) AS active_customers "
    "FROM fct_customer_lifetime_value GROUP BY geography"
)
METRIC_CUSTOMER_COUNT = _with(
    "SELECT geography, count(DISTINCT customer_id) AS customer_count FROM fct_customer_lifetime_value GROUP BY geography"
)
METRIC_AVG_LTV = _with(
    f"SELECT ltv_segment, CAST({_mean('total_revenue')} AS DECIMAL(18,2)) AS avg_ltv "
    "FROM fct_customer_lifetime_value GROUP BY ltv_segment"
)
METRIC_TOTAL_CUSTOMER_REVENUE = _with(
    "SELECT ltv_segment, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_customer_revenue "
    "FROM fct_customer_lifetime_value GROUP BY ltv_segment"
)
METRIC_PRODUCT_REVENUE = _with(
    "SELECT category_name, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) AS product_revenue "
    "FROM fct_product_performance GROUP BY category_name"
)
METRIC_UNITS_SOLD = _with(
    "SELECT category_name, CAST(coalesce(sum(total_units_sold), 0) AS BIGINT) AS units_sold "
    "FROM fct_product_performance GROUP BY category_name"
)
METRIC_PRODUCT_ORDER_COUNT = _with(
    "SELECT category_name, CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS product_order_count "
    "FROM fct_product_performance GROUP BY category_name"
)
METRIC_REVENUE_PER_CUSTOMER = _with(
    f"""
SELECT coalesce(n.geography, d.geography) AS geography,
       CAST({_div("coalesce(n.rev, 0)", "d.cnt", 2)} AS DECIMAL(18,2)) AS revenue_per_customer
FROM (SELECT geography, coalesce(sum(order_revenue), 0) AS rev FROM fct_orders
      WHERE status = 'completed' GROUP BY geography) n
FULL OUTER JOIN (SELECT geography, count(DISTINCT customer_id) AS cnt FROM fct_customer_lifetime_value
                 GROUP BY geography) d
ON n.geography IS NOT DISTINCT FROM d.geography
"""
)

_DAILY = """
daily AS (SELECT CAST(order_date AS DATE) AS d, sum(order_revenue) AS rev FROM fct_orders
          WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM daily), (SELECT max(d) FROM daily),
                                           INTERVAL 1 DAY)) AS DATE) AS d)
"""

METRIC_REVENUE_YTD = _with(
    f"""
, {_DAILY.strip()}
SELECT cal.d AS metric_time__day,
       CAST(sum(daily.rev) OVER (PARTITION BY year(cal.d) ORDER BY cal.d
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS revenue_ytd
FROM cal LEFT JOIN daily ON cal.d = daily.d
"""
)

METRIC_REVENUE_TRAILING_3M = _with(
    f"""
, {_DAILY.strip()}
SELECT cal.d AS metric_time__day, CAST(sum(x.rev) AS DECIMAL(18,2)) AS revenue_trailing_3m
FROM cal LEFT JOIN daily x ON x.d > cal.d - INTERVAL 3 MONTH AND x.d <= cal.d
GROUP BY cal.d
"""
)


def _mom_growth(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    on_cur = "".join(f" AND cur.{c} IS NOT DISTINCT FROM c.{c}" for c in keys)
    on_prev = "".join(f" AND p.{c} IS NOT DISTINCT FROM c.{c}" for c in keys)
    on_last = " AND ".join(f"l.{c} IS NOT DISTINCT FROM c.{c}" for c in keys) or "true"
    sel = "".join(f"c.{c}, " for c in keys)
    growth = _div("coalesce(cur.r, 0) * 100 - p.r * 100", "p.r", 6, 2, 2)
    return f"""
, monthly AS (SELECT {k}CAST(date_trunc('month', order_date) AS TIMESTAMP) AS m,
                     coalesce(sum(order_revenue), 0) AS r
              FROM fct_orders WHERE status = 'completed' AND order_date IS NOT NULL
              GROUP BY ALL),
cand AS (SELECT {k}m FROM monthly UNION SELECT {k}CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) FROM monthly),
lastm AS (SELECT {k}max(m) AS last_m FROM monthly GROUP BY ALL)
SELECT {sel}c.m AS metric_time__month,
       CAST(CASE WHEN p.r IS NULL OR p.r = 0 THEN NULL ELSE {growth} END AS DECIMAL(18,6)) AS revenue_mom_growth
FROM cand c
JOIN lastm l ON {on_last}
LEFT JOIN monthly cur ON cur.m = c.m{on_cur}
LEFT JOIN monthly p ON p.m = c.m - INTERVAL 1 MONTH{on_prev}
WHERE c.m <= l.last_m
"""


METRIC_REVENUE_MOM_GROWTH = _with(_mom_growth([]))
MOM_GROWTH_TREND = _with(
    "SELECT * FROM (" + _mom_growth([]).replace("\n, monthly", "\nWITH monthly", 1) + ") g "
    "WHERE year(metric_time__month) = 2025 ORDER BY metric_time__month"
)
_REGION_GROWTH = _mom_growth(["aws_region"]).replace("\n, monthly", "\nWITH monthly", 1)
TOP_GROWTH_REGION = _with(
    "SELECT aws_region, metric_time__month, revenue_mom_growth FROM (" + _REGION_GROWTH + ") g "
    "WHERE year(metric_time__month) = 2025 AND revenue_mom_growth IS NOT NULL "
    "ORDER BY revenue_mom_growth DESC, aws_region ASC NULLS LAST, metric_time__month ASC LIMIT 1"
)

METRICS_BY_DIMENSION = _with(
    f"SELECT customer_tier, {_COMPLETED_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count, "
    f"CAST({_mean('order_revenue')} AS DECIMAL(18,2)) AS avg_order_value FROM fct_orders GROUP BY customer_tier"
)
METRICS_BY_TIME_GRAIN = _with(
    f"SELECT CAST(date_trunc('quarter', order_date) AS DATE) AS order__order_date__quarter, "
    f"{_COMPLETED_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count FROM fct_orders GROUP BY 1"
)
_ENTITY_REVENUE = """
SELECT v.ltv_segment AS seg, CAST(coalesce(sum(o.order_revenue), 0) AS DECIMAL(18,2)) AS total_revenue
FROM fct_orders o LEFT JOIN fct_customer_lifetime_value v ON o.customer_id = v.customer_id
WHERE o.status = 'completed' GROUP BY v.ltv_segment
"""
METRICS_ENTITY_JOIN = _with(
    f"SELECT seg AS customer__ltv_segment, total_revenue FROM ({_ENTITY_REVENUE}) e"
)
METRICS_WHERE = _with(
    f"SELECT order_month, {_COMPLETED_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count "
    "FROM fct_orders WHERE geography = 'EMEA' AND customer_tier = 'enterprise' GROUP BY order_month"
)
METRICS_TIME_RANGE = _with(
    f"SELECT CAST(order_date AS DATE) AS metric_time__day, {_COMPLETED_REVENUE} AS total_revenue, "
    "count(DISTINCT order_id) AS order_count FROM fct_orders "
    "WHERE order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2025-04-01' GROUP BY 1"
)
METRICS_MULTI_MODEL = _with(
    f"""
SELECT coalesce(r.geography, c.geography) AS geography,
       CAST(coalesce(r.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(c.active_customers, 0) AS BIGINT) AS active_customers, c.avg_ltv
FROM (SELECT geography, coalesce(sum(order_revenue), 0) AS total_revenue FROM fct_orders
      WHERE status = 'completed' GROUP BY geography) r
FULL OUTER JOIN (SELECT geography, count(DISTINCT customer_id) AS active_customers,
                        CAST({_mean('total_revenue')} AS DECIMAL(18,2)) AS avg_ltv
                 FROM fct_customer_lifetime_value GROUP BY geography) c
ON r.geography IS NOT DISTINCT FROM c.geography
"""
)

REVENUE_BY_GEOGRAPHY = _with(
    f"SELECT order_month, geography, {_COMPLETED_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count, "
    f"CAST({_mean('order_revenue')} AS DECIMAL(18,2)) AS avg_order_value FROM fct_orders GROUP BY order_month, geography"
)
_SEGMENT_PERFORMANCE = f"""
SELECT coalesce(e.seg, c.ltv_segment) AS ltv_segment,
       CAST(coalesce(e.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue,
       CAST(coalesce(c.n, 0) AS BIGINT) AS active_customers, c.avg_ltv,
       CAST({_div("coalesce(e.total_revenue, 0)", "coalesce(c.n, 0)", 2)} AS DECIMAL(18,2)) AS revenue_per_customer
FROM ({_ENTITY_REVENUE}) e
FULL OUTER JOIN (SELECT ltv_segment, count(DISTINCT customer_id) AS n,
                        CAST({_mean('total_revenue')} AS DECIMAL(18,2)) AS avg_ltv
                 FROM fct_customer_lifetime_value GROUP BY ltv_segment) c
ON e.seg IS NOT DISTINCT FROM c.ltv_segment
"""
CUSTOMER_SEGMENT_PERFORMANCE = _with(_SEGMENT_PERFORMANCE)
TOP_CUSTOMER_SEGMENT = _with(
    f"SELECT ltv_segment, total_revenue FROM ({_SEGMENT_PERFORMANCE}) s "
    "ORDER BY total_revenue DESC, ltv_segment ASC NULLS LAST LIMIT 1"
)
_CATEGORY_REVENUE = """
SELECT category_name, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) AS product_revenue,
       CAST(coalesce(sum(total_units_sold), 0) AS BIGINT) AS units_sold
FROM fct_product_performance GROUP BY category_name
"""
PRODUCT_CATEGORY_REVENUE = _with(_CATEGORY_REVENUE)
TOP_PRODUCT_CATEGORIES = _with(
    f"""
SELECT CAST(row_number() OVER (ORDER BY product_revenue DESC, category_name ASC NULLS LAST) AS INTEGER)
         AS category_rank, category_name, product_revenue, units_sold
FROM ({_CATEGORY_REVENUE}) c
ORDER BY category_rank LIMIT 5
"""
)
REGIONAL_CUSTOMER_GROWTH = _with(
    "SELECT geography, CAST(date_trunc('month', customer_since) AS TIMESTAMP) AS customer__customer_since__month, "
    "count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) AS customer_count "
    "FROM fct_customer_lifetime_value GROUP BY 1, 2"
)
EXECUTIVE_KPIS = _with(
    f"""
SELECT o.total_revenue, o.order_count, o.avg_order_value, c.active_customers,
       CAST({_div("o.total_revenue", "c.active_customers", 2)} AS DECIMAL(18,2)) AS revenue_per_customer,
       o.revenue_ytd
FROM (SELECT {_COMPLETED_REVENUE} AS total_revenue, count(DISTINCT order_id) AS order_count,
             CAST({_mean('order_revenue')} AS DECIMAL(18,2)) AS avg_order_value,
             CAST(sum(CASE WHEN order_date >= TIMESTAMP '2026-01-01' AND order_date < TIMESTAMP '2027-01-01'
                           THEN order_revenue END) AS DECIMAL(18,2)) AS revenue_ytd
      FROM fct_orders) o,
     (SELECT count(DISTINCT customer_id) AS active_customers FROM fct_customer_lifetime_value) c
"""
)
GEOGRAPHY_QUARTER_REVENUE = _with(
    "SELECT 'EMEA' AS geography, 'Q1 2025' AS fiscal_quarter, CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue "
    "FROM fct_revenue_by_region WHERE geography = 'EMEA' "
    "AND order_month BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-03-01'"
)

REVENUE_RECOGNITION_BY_PERIOD = _with(
    "SELECT finance_period, geography, "
    "CAST(coalesce(sum(recognised_revenue), 0) AS DECIMAL(18,2)) AS recognised_revenue, "
    "CAST(coalesce(sum(returned_amount), 0) AS DECIMAL(18,2)) AS returned_amount, count(*) AS n_orders "
    "FROM fct_revenue_recognised GROUP BY finance_period, geography"
)
RECONCILE_REVENUE = _with(
    """
SELECT source, completed_revenue,
       CAST(completed_revenue - (SELECT coalesce(sum(total_revenue), 0) FROM fct_revenue_by_region) AS DECIMAL(18,2))
         AS difference
FROM (
  SELECT 'fct_customer_lifetime_value' AS source,
         CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2)) AS completed_revenue FROM fct_customer_lifetime_value
  UNION ALL SELECT 'fct_revenue_by_region', CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2))
            FROM fct_revenue_by_region
  UNION ALL SELECT 'fct_product_performance', CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(18,2))
            FROM fct_product_performance
  UNION ALL SELECT 'fct_revenue_recognised', CAST(coalesce(sum(recognised_revenue), 0) AS DECIMAL(18,2))
            FROM fct_revenue_recognised
  UNION ALL SELECT 'metric_total_revenue', CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(18,2))
            FROM fct_orders WHERE status = 'completed') s
"""
)

# ---------------------------------------------------------------------------
# data tests

CHECK_NOT_NULL = "SELECT * FROM raw_customers WHERE email IS NULL"
CHECK_UNIQUE = (
    "SELECT order_id, count(*) AS n_rows FROM raw_orders WHERE order_id IS NOT NULL "
    "GROUP BY order_id HAVING count(*) > 1"
)
CHECK_ACCEPTED_VALUES = (
    "SELECT status, count(*) AS n_rows FROM raw_orders "
    "WHERE status IS NOT NULL AND status NOT IN ('pending', 'completed', 'returned', 'cancelled') GROUP BY status"
)
CHECK_RELATIONSHIPS = (
    "SELECT customer_id, count(*) AS n_rows FROM raw_orders o WHERE customer_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id) GROUP BY customer_id"
)
CHECK_CONSTRAINTS = _with(
    " UNION ALL ".join(
        f"SELECT '{m}' AS model, CAST({k} AS BIGINT) AS key_value, count(*) AS n_rows FROM {m} "
        f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
        for m, k in [
            ("dim_customers", "customer_id"),
            ("fct_customer_lifetime_value", "customer_id"),
            ("fct_orders", "order_id"),
            ("dim_products", "product_id"),
            ("fct_product_performance", "product_id"),
        ]
    )
)

# ---------------------------------------------------------------------------
# cleaning and the change feed

DEDUPE_RAW_ORDERS = """
SELECT order_id, customer_id, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
                               customer_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
  FROM raw_orders) r
WHERE rn = 1
"""
DEDUPE_RAW_CUSTOMERS = """
SELECT customer_id, first_name, last_name, email, company, country, aws_region, customer_tier, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, email DESC NULLS LAST,
                               first_name DESC NULLS LAST, last_name DESC NULLS LAST, company DESC NULLS LAST,
                               country DESC NULLS LAST, aws_region DESC NULLS LAST,
                               customer_tier DESC NULLS LAST) AS rn
  FROM raw_customers) r
WHERE rn = 1
"""
QUARANTINE_BAD_ORDER_LINES = """
WITH v AS (SELECT DISTINCT * FROM raw_order_items),
k AS (SELECT order_item_id, count(*) AS n FROM v GROUP BY order_item_id)
SELECT v.order_item_id, v.order_id, v.product_id, v.quantity, v.unit_price
FROM v JOIN k ON v.order_item_id IS NOT DISTINCT FROM k.order_item_id
WHERE k.n = 1 AND v.order_id IS NOT NULL AND v.product_id IS NOT NULL
"""
APPEND_NEW_ORDERS = """
SELECT order_id, customer_id, status, created_at, updated_at FROM raw_orders
UNION ALL
SELECT order_id, customer_id, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, seq_no DESC) AS rn
  FROM order_updates u
  WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.order_id = u.order_id)) n
WHERE rn = 1
"""
DELETE_RAW_ROWS = "SELECT * FROM raw_orders WHERE NOT coalesce(created_at < TIMESTAMP '2023-01-01', false)"
REFRESH_ORDERS_FROM_FEED = """
WITH c AS (
  SELECT order_id, customer_id, status, created_at, updated_at, 0 AS src, CAST(NULL AS BIGINT) AS seq FROM raw_orders
  UNION ALL
  SELECT order_id, customer_id, status, created_at, updated_at, 1 AS src, seq_no AS seq FROM order_updates)
SELECT order_id, customer_id, status, created_at, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, src DESC,
                               seq DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST,
                               created_at DESC NULLS LAST) AS rn
  FROM c) w
WHERE rn = 1
"""
WRITE_ORDERS_PARTITIONED = FCT_ORDERS
SCAN_ORDERS_PARTITIONS = _with(
    "SELECT * FROM fct_orders WHERE geography = 'EMEA' "
    "AND order_date >= TIMESTAMP '2025-01-01' AND order_date < TIMESTAMP '2025-04-01'"
)
WRITE_LTV_SNAPSHOT = _with("SELECT DATE '2026-12-31' AS snapshot_date, * FROM fct_customer_lifetime_value")

# ---------------------------------------------------------------------------
# analytics

CUSTOMER_COHORT_RETENTION = _with(
    f"""
, a AS (SELECT DISTINCT customer_id, order_month AS m FROM stg_orders
        WHERE is_completed AND customer_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cm FROM a GROUP BY customer_id),
s AS (SELECT cm, count(*) AS size FROM c GROUP BY cm)
SELECT c.cm AS cohort_month, CAST(date_diff('month', c.cm, a.m) AS INTEGER) AS months_since,
       s.size AS cohort_size, count(*) AS active_customers,
       CAST({_div("count(*)", "s.size", 6, 0, 0)} AS DECIMAL(18,6)) AS retention_rate
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cm = c.cm
GROUP BY c.cm, a.m, s.size
"""
)
PRODUCT_AFFINITY_PAIRS = _with(
    """
, co AS (SELECT DISTINCT order_id FROM stg_orders WHERE is_completed),
b AS (SELECT DISTINCT order_id, product_id FROM stg_order_items
      WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM co)),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS n FROM b x JOIN b y
          ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT pairs.a AS product_a, pairs.b AS product_b, pairs.n AS n_orders, pa.n AS orders_a, pb.n AS orders_b
FROM pairs JOIN p pa ON pa.product_id = pairs.a JOIN p pb ON pb.product_id = pairs.b
ORDER BY n_orders DESC, product_a, product_b LIMIT 1000
"""
)
CHURN_FEATURES = _with(
    """
, o AS (
  SELECT customer_id, count(*) AS orders_total, coalesce(sum(order_revenue), 0) AS revenue_total,
         count(*) FILTER (WHERE CAST(created_at AS DATE) > DATE '2026-09-30'
                            AND CAST(created_at AS DATE) <= DATE '2026-12-31') AS orders_3m,
         coalesce(sum(order_revenue) FILTER (WHERE CAST(created_at AS DATE) > DATE '2026-09-30'
                                              AND CAST(created_at AS DATE) <= DATE '2026-12-31'), 0) AS revenue_3m,
         max(CAST(created_at AS DATE)) AS last_d
  FROM int_orders_enriched
  WHERE is_completed AND customer_id IS NOT NULL AND created_at < TIMESTAMP '2027-01-01'
  GROUP BY customer_id),
c AS (SELECT customer_id, min(CAST(created_at AS DATE)) AS since FROM raw_customers
      WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, CAST(coalesce(o.orders_total, 0) AS BIGINT) AS orders_total,
       CAST(coalesce(o.revenue_total, 0) AS DECIMAL(18,2)) AS revenue_total,
       CAST(coalesce(o.orders_3m, 0) AS BIGINT) AS orders_3m,
       CAST(coalesce(o.revenue_3m, 0) AS DECIMAL(18,2)) AS revenue_3m,
       CAST(date_diff('day', o.last_d, DATE '2026-12-31') AS INTEGER) AS days_since_last_order,
       CAST(date_diff('day', c.since, DATE '2026-12-31') AS INTEGER) AS tenure_days
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
"""
)

# ---------------------------------------------------------------------------
# streams (final state after the whole feed)

STREAM_ORDER_FEED_INGEST = "SELECT DISTINCT * FROM order_updates"
STREAM_UPSERT_ORDERS = REFRESH_ORDERS_FROM_FEED
STREAM_ORDER_CHANGES_PER_HOUR = """
SELECT CAST(date_trunc('hour', updated_at) AS TIMESTAMP) AS window_start, lower(trim(status)) AS status,
       count(*) AS n_changes
FROM (SELECT DISTINCT * FROM order_updates) r
WHERE updated_at IS NOT NULL
GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# data-test report and build reports


def _declared_test_sql() -> str:
    from ledgerline.plans.quality import DECLARED_TESTS, SOURCE_TABLES

    parts = []
    for name, spec in DECLARED_TESTS.items():
        table = SOURCE_TABLES.get(name, name)
        for c in spec.not_null:
            parts.append(
                f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'not_null' AS test_name, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {table}"
            )
        for c in spec.unique:
            parts.append(
                f"SELECT '{name}', '{c}', 'unique', (SELECT count(*) FROM (SELECT {c} FROM {table} "
                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1) d)"
            )
        for c, values in spec.accepted.items():
            listed = ", ".join(f"'{v}'" for v in values)
            parts.append(
                f"SELECT '{name}', '{c}', 'accepted_values', "
                f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})) FROM {table}"
            )
        for c, (parent, field) in spec.relationships.items():
            parts.append(
                f"SELECT '{name}', '{c}', 'relationships', count(DISTINCT {c}) FROM {table} t "
                f"WHERE {c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{field} = t.{c})"
            )
    union = "\nUNION ALL ".join(parts)
    return (
        f"SELECT table_name, column_name, test_name, CAST(failures AS BIGINT) AS failures, "
        f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union}) r"
    )


RUN_DATA_TESTS = _with(_declared_test_sql())

_TIME_SPINE_ROWS = (
    "(SELECT count(*) FROM range(DATE '2020-01-01', DATE '2029-01-01', INTERVAL 1 DAY) d(day) "
    "WHERE day > DATE '2021-12-31' AND day < DATE '2029-12-31')"
)


def _key_failures(model: str, key: str) -> str:
    return (
        f"(SELECT coalesce(sum(n), 0) FROM (SELECT {key}, count(*) AS n FROM {model} GROUP BY {key} "
        f"HAVING {key} IS NULL OR count(*) > 1) k)"
    )


_PLATFORM_REPORT = " UNION ALL ".join(
    [
        f"SELECT '{m}' AS model, (SELECT count(*) FROM {m}) AS row_count, {_key_failures(m, k)} AS key_failures"
        for m, k in [
            ("dim_customers", "customer_id"),
            ("fct_customer_lifetime_value", "customer_id"),
            ("fct_orders", "order_id"),
        ]
    ]
    + ["SELECT 'fct_revenue_by_region', (SELECT count(*) FROM fct_revenue_by_region), 0"]
    + [
        f"SELECT '{m}', (SELECT count(*) FROM {m}), {_key_failures(m, k)}"
        for m, k in [("dim_products", "product_id"), ("fct_product_performance", "product_id")]
    ]
    + [f"SELECT 'time_spine_day', {_TIME_SPINE_ROWS}, 0"]
)
BUILD_PLATFORM_MARTS = _with(
    f"SELECT model, CAST(row_count AS BIGINT) AS row_count, CAST(key_failures AS BIGINT) AS key_failures, "
    f"key_failures = 0 AS written FROM ({_PLATFORM_REPORT}) r"
)
BUILD_MARKETING_MARTS = _with(
    f"""
SELECT 'mart_customer_segments' AS model, CAST((SELECT count(*) FROM mart_customer_segments) AS BIGINT) AS row_count,
       CAST({_key_failures("mart_customer_segments", "customer_id")} AS BIGINT) AS key_failures, true AS written
UNION ALL
SELECT 'mart_region_performance', CAST((SELECT count(*) FROM mart_region_performance) AS BIGINT), CAST(0 AS BIGINT), true
"""
)
BUILD_FINANCE_MARTS = _with(
    """
SELECT 'fct_revenue_recognised' AS model, CAST((SELECT count(*) FROM fct_revenue_recognised) AS BIGINT) AS row_count,
       CAST((SELECT count(*) FROM fct_revenue_recognised WHERE recognised_revenue IS NULL) AS BIGINT) AS null_recognised,
       true AS written
UNION ALL SELECT 'fct_product_revenue', CAST((SELECT count(*) FROM fct_product_revenue) AS BIGINT), CAST(0 AS BIGINT), true
UNION ALL SELECT 'fct_geography_pnl', CAST((SELECT count(*) FROM fct_geography_pnl) AS BIGINT), CAST(0 AS BIGINT), true
"""
)
_ALL_REPORT = f"""
SELECT model, row_count, key_failures = 0 AS written FROM ({_PLATFORM_REPORT}) p
UNION ALL SELECT 'mart_customer_segments', (SELECT count(*) FROM mart_customer_segments), true
UNION ALL SELECT 'mart_region_performance', (SELECT count(*) FROM mart_region_performance), true
UNION ALL SELECT 'fct_revenue_recognised', (SELECT count(*) FROM fct_revenue_recognised), true
UNION ALL SELECT 'fct_product_revenue', (SELECT count(*) FROM fct_product_revenue), true
UNION ALL SELECT 'fct_geography_pnl', (SELECT count(*) FROM fct_geography_pnl), true
"""
BUILD_ALL_MARTS = _with(
    f"""
, tests AS ({_declared_test_sql()})
SELECT a.model, CAST(a.row_count AS BIGINT) AS row_count, a.written,
       CAST((SELECT count(*) FROM tests t WHERE t.status = 'fail' AND t.table_name = a.model) AS BIGINT) AS failed_tests
FROM ({_ALL_REPORT}) a
"""
)

# ---------------------------------------------------------------------------
# jobs whose stored result equals a model

ENFORCE_CONTRACT = FCT_ORDERS
INCREMENTAL_ORDERS_REFRESH = FCT_ORDERS
SEED_RAW_TABLES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded FROM {t}"
    for t in ("raw_customers", "raw_orders", "raw_order_items", "raw_products", "raw_product_categories", "cloud_regions")
)
# the lifetime-value table as of 2026-06-30: orders placed up to that day, recency cutoff 90 days before it
_CHAIN_JUNE_2026 = MODEL_CHAIN.replace(
    "  FROM raw_orders),", "  FROM raw_orders WHERE created_at < TIMESTAMP '2026-07-01'),", 1
).replace(CUTOFF_90D, "2026-04-01 00:00:00")
READ_LTV_SNAPSHOT = (
    f"WITH {_CHAIN_JUNE_2026.strip()}\n"
    "SELECT DATE '2026-06-30' AS snapshot_date, * FROM fct_customer_lifetime_value\n"
)

REVENUE_BY_CATEGORY_MONTH = _with(
    """
SELECT d.category_name, o.order_month,
       CAST(coalesce(sum(i.line_total), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       count(DISTINCT i.order_id) AS orders
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id AND o.is_completed
LEFT JOIN dim_products d ON d.product_id = i.product_id
GROUP BY d.category_name, o.order_month
"""
)

PRODUCT_RETURN_RATES = _with(
    f"""
, r AS (
  SELECT i.product_id, o.order_month,
         coalesce(sum(CASE WHEN o.status = 'completed' THEN i.line_total END), 0) AS kept,
         coalesce(sum(CASE WHEN o.status = 'returned' THEN i.line_total END), 0) AS back
  FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id AND o.status IN ('completed', 'returned')
  GROUP BY 1, 2)
SELECT r.product_id, r.order_month, d.product_name, d.category_name,
       CAST(kept AS DECIMAL(18,2)) AS total_revenue, CAST(back AS DECIMAL(18,2)) AS returned_amount,
       CAST(CASE WHEN kept + back > 0 THEN {_div("back", "kept + back", 6, 2, 2)} END AS DECIMAL(18,6)) AS return_rate
FROM r JOIN dim_products d ON d.product_id = r.product_id
"""
)
ORDER_STATUS_HISTORY = """
WITH c AS (
  SELECT order_id, updated_at, lower(trim(status)) AS status FROM order_updates WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY seq_no DESC) = 1),
s AS (
  SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
  FROM c WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)),
p AS (
  SELECT order_id, status, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
  FROM s WHERE starts)
SELECT *, valid_to IS NULL AS is_current FROM p
"""
FEED_LATENCY_BY_HOUR = """
WITH l AS (
  SELECT CAST(date_trunc('hour', updated_at) AS TIMESTAMP) AS h,
         CAST((epoch_us(emitted_at) - epoch_us(updated_at)) AS DECIMAL(24,0)) * 0.000001 AS s
  FROM (SELECT DISTINCT * FROM order_updates) u WHERE updated_at IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY s) AS i, count(*) OVER (PARTITION BY h) AS n FROM l)
SELECT h AS window_start, count(*) AS n_records,
       CAST(min(CASE WHEN i * 100 >= n * 50 THEN s END) AS DECIMAL(18,6)) AS p50_seconds,
       CAST(min(CASE WHEN i * 100 >= n * 90 THEN s END) AS DECIMAL(18,6)) AS p90_seconds,
       CAST(min(CASE WHEN i * 100 >= n * 99 THEN s END) AS DECIMAL(18,6)) AS p99_seconds,
       CAST(max(s) AS DECIMAL(18,6)) AS max_seconds
FROM r GROUP BY h
"""


def _completed_by_group(orders_sql: str) -> str:
    """Completed revenue by order month and geography with the rows of ``orders_sql`` as the raw orders."""
    chain = MODEL_CHAIN.strip().replace("FROM raw_orders)", f"FROM ({orders_sql}) raw)")
    return f"""
WITH {chain}
SELECT order_month, geography, CAST(coalesce(sum(order_revenue), 0) AS DECIMAL(18,2)) AS total_revenue
FROM fct_orders WHERE is_completed GROUP BY 1, 2
"""


STREAM_REVENUE_BY_REGION_MONTH = _completed_by_group(REFRESH_ORDERS_FROM_FEED)
REVENUE_RESTATEMENTS = f"""
SELECT coalesce(p.order_month, r.order_month) AS order_month, coalesce(p.geography, r.geography) AS geography,
       coalesce(p.total_revenue, 0) AS published_revenue, coalesce(r.total_revenue, 0) AS restated_revenue,
       coalesce(r.total_revenue, 0) - coalesce(p.total_revenue, 0) AS difference
FROM ({_completed_by_group(DEDUPE_RAW_ORDERS)}) p
FULL JOIN ({STREAM_REVENUE_BY_REGION_MONTH}) r
ON p.order_month IS NOT DISTINCT FROM r.order_month AND p.geography IS NOT DISTINCT FROM r.geography
WHERE coalesce(p.total_revenue, 0) <> coalesce(r.total_revenue, 0)
"""
CUSTOMER_TIER_MIGRATION = """
WITH r AS (SELECT DISTINCT * FROM raw_customers),
s AS (
  SELECT customer_id, lower(customer_tier) AS to_tier, lag(lower(customer_tier)) OVER w AS from_tier, row_number() OVER w AS i
  FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY created_at NULLS FIRST, email NULLS FIRST, first_name NULLS FIRST,
                      last_name NULLS FIRST, company NULLS FIRST, country NULLS FIRST, aws_region NULLS FIRST,
                      customer_tier NULLS FIRST))
SELECT from_tier, to_tier, count(DISTINCT customer_id) AS n_customers
FROM s WHERE i > 1 AND from_tier IS DISTINCT FROM to_tier GROUP BY 1, 2
"""
RESOLVE_CUSTOMER_ACCOUNTS = """
WITH RECURSIVE e AS (
  SELECT DISTINCT customer_id, trim(lower(email)) AS email FROM raw_customers WHERE trim(lower(email)) <> ''),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b USING (email)),
reach AS (
  SELECT DISTINCT customer_id AS a, customer_id AS b FROM raw_customers
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS customer_id, min(b) AS party_id, count(*) AS n_accounts FROM reach GROUP BY a
"""
CHAMPION_KPIS_BY_GEOGRAPHY = _with(
    f"""
, champions AS (SELECT * FROM fct_customer_lifetime_value WHERE ltv_segment = 'champion'),
o AS (
  SELECT f.geography, coalesce(sum(CASE WHEN f.is_completed THEN order_revenue END), 0) AS total_revenue,
         count(DISTINCT order_id) AS order_count,
         sum(CASE WHEN order_date >= '2026-01-01' AND order_date < '2027-01-01' THEN order_revenue END) AS ytd,
         sum(CASE WHEN order_date >= '2026-10-01' AND order_date < '2027-01-01' THEN order_revenue END) AS last_3m
  FROM fct_orders f JOIN champions c ON f.customer_id = c.customer_id GROUP BY 1),
c AS (
  SELECT geography, count(DISTINCT customer_id) AS n, {_mean("total_revenue")} AS ltv FROM champions GROUP BY 1)
SELECT coalesce(o.geography, c.geography) AS geography,
       CAST(coalesce(o.total_revenue, 0) AS DECIMAL(18,2)) AS total_revenue, coalesce(order_count, 0) AS order_count,
       CAST(ytd AS DECIMAL(18,2)) AS revenue_ytd, CAST(last_3m AS DECIMAL(18,2)) AS revenue_trailing_3m,
       coalesce(n, 0) AS active_customers, CAST(ltv AS DECIMAL(18,2)) AS avg_ltv
FROM o FULL JOIN c ON o.geography IS NOT DISTINCT FROM c.geography
"""
)
MONTHLY_BUSINESS_REVIEW = _with(
    f"""
, f AS (SELECT * FROM fct_orders WHERE customer_tier = 'enterprise' AND order_date IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series((SELECT min(date_trunc('month', order_date)) FROM f),
                                     (SELECT max(date_trunc('month', order_date)) FROM f), INTERVAL 1 MONTH)) AS TIMESTAMP) AS m),
grid AS (SELECT geography, m, CAST(last_day(m) AS DATE) AS d FROM (SELECT DISTINCT geography FROM f) g, months),
growth AS ({_mom_growth(["geography"]).replace(chr(10) + ", monthly", chr(10) + "WITH monthly", 1).replace("FROM fct_orders", "FROM f")})
SELECT g.geography, g.m AS metric_time__month,
       CAST((SELECT coalesce(sum(order_revenue), 0) FROM f WHERE f.geography IS NOT DISTINCT FROM g.geography
             AND is_completed AND date_trunc('month', order_date) = g.m) AS DECIMAL(18,2)) AS total_revenue,
       r.revenue_mom_growth,
       CAST((SELECT sum(order_revenue) FROM f WHERE f.geography IS NOT DISTINCT FROM g.geography
             AND year(order_date) = year(g.d) AND CAST(order_date AS DATE) <= g.d) AS DECIMAL(18,2)) AS revenue_ytd,
       CAST((SELECT sum(order_revenue) FROM f WHERE f.geography IS NOT DISTINCT FROM g.geography
             AND CAST(order_date AS DATE) <= g.d AND CAST(order_date AS DATE) > g.d - INTERVAL 3 MONTH)
            AS DECIMAL(18,2)) AS revenue_trailing_3m
FROM grid g LEFT JOIN growth r ON r.geography IS NOT DISTINCT FROM g.geography AND r.metric_time__month = g.m
"""
)


def _chain_over(**tables: str) -> str:
    """The model chain with the rows of SQL statements in place of raw tables."""
    chain = MODEL_CHAIN.strip()
    for name, sql in tables.items():
        chain = chain.replace(f"FROM {name})", f"FROM ({sql}) {name}_rows)")
    return chain


CUSTOMER_REVENUE_MOVEMENTS = f"""
WITH {_chain_over(raw_customers=DEDUPE_RAW_CUSTOMERS, raw_orders=DEDUPE_RAW_ORDERS, raw_order_items=QUARANTINE_BAD_ORDER_LINES)},
b AS (SELECT customer_id, geography, CAST(date_trunc('quarter', order_date) AS TIMESTAMP) AS q, coalesce(sum(order_revenue), 0) AS rev
      FROM fct_orders WHERE is_completed AND customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
f AS (SELECT customer_id, min(q) AS first_q FROM b GROUP BY 1),
p AS (SELECT coalesce(n.customer_id, o.customer_id) AS customer_id, coalesce(n.geography, o.geography) AS geography,
             coalesce(n.q, o.q + INTERVAL 3 MONTH) AS q, o.rev AS opening, n.rev AS closing
      FROM b n FULL JOIN b o ON n.customer_id = o.customer_id AND n.q = o.q + INTERVAL 3 MONTH),
s AS (SELECT geography, q, coalesce(sum(opening), 0) AS opening,
             coalesce(sum(closing) FILTER (WHERE q = first_q), 0) AS new,
             coalesce(sum(closing) FILTER (WHERE opening IS NULL AND q > first_q), 0) AS again,
             coalesce(sum(closing - opening) FILTER (WHERE closing > opening), 0) AS expansion,
             coalesce(sum(opening - closing) FILTER (WHERE closing < opening), 0) AS contraction,
             coalesce(sum(opening) FILTER (WHERE closing IS NULL), 0) AS lost,
             coalesce(sum(closing), 0) AS closing
      FROM p JOIN f USING (customer_id) WHERE q <= (SELECT max(q) FROM b) GROUP BY 1, 2)
SELECT geography, q AS quarter_start, opening AS opening_revenue, new AS new_revenue, again AS returning_revenue,
       expansion AS expansion_revenue, contraction AS contraction_revenue, lost AS lost_revenue, closing AS closing_revenue,
       CASE WHEN opening > 0 THEN {_div("closing - new - again", "opening", 6, 2, 2)} END AS net_retention
FROM s
"""

_ORDER_COLUMNS = (
    "customer_id", "customer_name", "company", "aws_region", "region_name", "geography", "customer_tier", "status",
    "is_completed", "order_date", "order_month", "item_count", "total_units", "order_revenue",
)
COMPARE_ORDER_MARTS = f"""
WITH o AS (WITH {MODEL_CHAIN.strip()} SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM fct_orders),
w AS (WITH {_chain_over(raw_customers=DEDUPE_RAW_CUSTOMERS, raw_orders=REFRESH_ORDERS_FROM_FEED, raw_order_items=QUARANTINE_BAD_ORDER_LINES)}
      SELECT *, count(*) OVER (PARTITION BY order_id) AS n FROM fct_orders),
repeated AS (SELECT order_id FROM o WHERE n > 1 UNION SELECT order_id FROM w WHERE n > 1),
j AS (SELECT o.order_id AS old_id, w.order_id AS new_id,
             {", ".join(f"o.{c} IS DISTINCT FROM w.{c} AS {c}" for c in _ORDER_COLUMNS)}
      FROM (SELECT * FROM o ANTI JOIN repeated USING (order_id)) o FULL JOIN (SELECT * FROM w ANTI JOIN repeated USING (order_id)) w
      ON o.order_id = w.order_id),
m AS (SELECT * FROM j WHERE old_id IS NOT NULL AND new_id IS NOT NULL AND ({" OR ".join(_ORDER_COLUMNS)})),
r AS (SELECT 'repeated' AS row_status, NULL AS column_name, count(*) AS n_orders FROM repeated
      UNION ALL SELECT 'removed', NULL, count(*) FROM j WHERE new_id IS NULL
      UNION ALL SELECT 'added', NULL, count(*) FROM j WHERE old_id IS NULL
      UNION ALL SELECT 'identical', NULL, count(*) FROM j WHERE old_id = new_id AND NOT ({" OR ".join(_ORDER_COLUMNS)})
      UNION ALL SELECT 'modified', NULL, count(*) FROM m
      {" ".join(f"UNION ALL SELECT 'modified', '{c}', count(*) FROM m WHERE {c}" for c in _ORDER_COLUMNS)})
SELECT row_status, CAST(column_name AS VARCHAR) AS column_name, n_orders FROM r WHERE n_orders > 0
"""

# the plain way: every month end merges the orders known by then and computes the features from them
CHURN_TRAINING_SET = _with(
    f"""
, cutoffs AS (
  SELECT CAST(last_day(m) AS DATE) AS cutoff
  FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) t(m)),
candidates AS (
  SELECT order_id, customer_id, status, created_at, updated_at, 0 AS src, CAST(NULL AS BIGINT) AS seq, updated_at AS known_at
  FROM raw_orders
  UNION ALL
  SELECT order_id, customer_id, status, created_at, updated_at, 1, seq_no, emitted_at FROM order_updates),
known AS (
  SELECT * FROM cutoffs JOIN candidates ON known_at < cutoff + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY cutoff, order_id ORDER BY updated_at DESC NULLS LAST, src DESC,
                             seq DESC NULLS LAST, status DESC NULLS LAST, customer_id DESC NULLS LAST,
                             created_at DESC NULLS LAST) = 1),
totals AS (SELECT order_id, sum(line_total) AS revenue FROM stg_order_items GROUP BY order_id),
placed AS (
  SELECT cutoff, customer_id, CAST(created_at AS DATE) AS day, revenue,
         CAST(created_at AS DATE) > cutoff - INTERVAL 3 MONTH AS recent
  FROM known LEFT JOIN totals USING (order_id)
  WHERE lower(status) = 'completed' AND created_at < cutoff + INTERVAL 1 DAY),
features AS (
  SELECT cutoff, customer_id, count(*) AS orders_total, coalesce(sum(revenue), 0) AS revenue_total,
         count(*) FILTER (WHERE recent) AS orders_3m, coalesce(sum(revenue) FILTER (WHERE recent), 0) AS revenue_3m,
         max(day) AS last_day
  FROM placed GROUP BY ALL),
customers AS (SELECT customer_id, min(CAST(created_at AS DATE)) AS since FROM raw_customers GROUP BY customer_id),
today AS ({REFRESH_ORDERS_FROM_FEED}),
followed AS (
  SELECT DISTINCT cutoff, customer_id FROM cutoffs
  JOIN today ON CAST(created_at AS DATE) BETWEEN cutoff + 1 AND cutoff + 90 AND lower(status) = 'completed')
SELECT f.cutoff, f.customer_id, orders_total, CAST(revenue_total AS DECIMAL(18,2)) AS revenue_total, orders_3m,
       CAST(revenue_3m AS DECIMAL(18,2)) AS revenue_3m,
       CAST(f.cutoff - last_day AS INTEGER) AS days_since_last_order, CAST(f.cutoff - since AS INTEGER) AS tenure_days,
       n.cutoff IS NULL AS churned
FROM features f JOIN customers c USING (customer_id)
LEFT JOIN followed n ON n.cutoff = f.cutoff AND n.customer_id = f.customer_id
"""
)

STREAM_OVERDUE_ORDERS = f"""
SELECT order_id, valid_from AS pending_since, valid_to AS resolved_at, next_status AS resolved_status
FROM (SELECT *, lead(status) OVER (PARTITION BY order_id ORDER BY valid_from) AS next_status FROM ({ORDER_STATUS_HISTORY}) h) p
WHERE status = 'pending'
  AND coalesce(valid_to, (SELECT max(emitted_at) FROM order_updates)) - valid_from > INTERVAL 168 HOURS
"""
