"""Cleaning jobs for the raw exports: one row per key, with every removed row quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.operators.dedupe import split_winners, validate_keyed_rows

# Precedence among rows of one order: latest change, then status, customer and placement time.
ORDER_PRECEDENCE = ("updated_at", "status", "customer_id", "created_at")
# Precedence among rows of one customer: latest registration, then email, then the other columns in table order.
CUSTOMER_PRECEDENCE = (
    "created_at",
    "email",
    "first_name",
    "last_name",
    "company",
    "country",
    "aws_region",
    "customer_tier",
)


def dedupe_raw_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per order_id, quarantined losing rows with a reason)."""
    return split_winners(raw_orders, "order_id", ORDER_PRECEDENCE, "superseded_by_later_row")


def dedupe_raw_customers(raw_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per customer_id, the latest registration; quarantined other rows)."""
    return split_winners(raw_customers, "customer_id", CUSTOMER_PRECEDENCE, "superseded_by_later_registration")


def quarantine_bad_order_lines(raw_order_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines, one per order_item_id; failing lines and dropped repeats with a reason)."""
    return validate_keyed_rows(raw_order_items, "order_item_id", ("order_id", "product_id"))
