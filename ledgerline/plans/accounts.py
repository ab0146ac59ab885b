"""Customer accounts over their repeated registrations: tier changes and accounts of one party."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.plans.cleaning import CUSTOMER_PRECEDENCE


def customer_tier_migration(raw_customers: DataFrame) -> DataFrame:
    """Customers per pair of tiers between which a registration moved them; exact repeats of a row count once."""
    registrations = raw_customers.select("customer_id", *CUSTOMER_PRECEDENCE).distinct()
    tier = F.lower("customer_tier")
    by_time = Window.partitionBy("customer_id").orderBy(*[F.col(c).asc_nulls_first() for c in CUSTOMER_PRECEDENCE])
    # a struct tells a NULL tier from no earlier registration
    steps = registrations.select("customer_id", tier.alias("to_tier"), F.lag(F.struct(tier.alias("tier"))).over(by_time).alias("before"))
    moved = steps.where(F.col("before").isNotNull() & ~F.col("before.tier").eqNullSafe(F.col("to_tier")))
    return moved.groupBy(F.col("before.tier").alias("from_tier"), "to_tier").agg(
        F.countDistinct("customer_id").alias("n_customers")
    )


def resolve_customer_accounts(raw_customers: DataFrame) -> DataFrame:
    """The party of every customer: accounts connected by shared emails, however long the chain.

    Every account links to the smallest one with its email, so an email shared
    by many accounts gives one link for each, not one for each pair.
    """
    email = F.trim(F.lower("email"))
    named = raw_customers.select("customer_id", email.alias("email")).where("email <> ''").distinct()
    first = named.groupBy("email").agg(F.min("customer_id").alias("b"))
    parties = connected_components(named.join(first, "email").select(F.col("customer_id").alias("a"), "b"))
    customers = raw_customers.select("customer_id").distinct()
    found = customers.join(parties, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("party_id")
    )
    sizes = found.groupBy("party_id").agg(F.count("*").alias("n_accounts"))
    return found.join(sizes, "party_id").select("customer_id", "party_id", "n_accounts")
