"""Customer reports: order enrichment, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline_outer,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    trunc,
    when,
    zeroifnull,
)

from cupel.functions.times import epoch_to_date
from cupel.operators.components import find_component_roots
from cupel.operators.latest import latest
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.sources.datasets import load
from cupel.sources.table import write_scratch_table

_DETAIL_COLUMNS = ("name", "email", "address")


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join each order's latest version with its customer's latest details."""
    enriched_df = salted_left_join(
        latest(orders, "order_id"),
        latest(customers, "customer_id", *_DETAIL_COLUMNS).withColumn(
            "found", lit(True)
        ),
        key="customer_id",
        hot=find_hot_keys(orders, "customer_id"),
        spread_by="order_id",
    )
    return enriched_df.select(
        *orders.columns, *_DETAIL_COLUMNS, isnotnull("found").alias("customer_found")
    )


def build_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the customers who placed an order, per sign-up month and order month."""
    month = trunc(epoch_to_date(col("created_at")), "month")
    members = latest(customers, "customer_id").select(
        "customer_id", month.alias("cohort_month")
    )
    # Pre-aggregate before the join, so even the busiest customer has only one row per month.
    activity = (
        latest(orders, "order_id")
        .select("customer_id", month.alias("order_month"))
        .dropna()
        .groupBy("customer_id", "order_month")
        .count()
        .groupBy("customer_id")
        .agg(collect_list(struct("order_month", "count")).alias("months"))
    )
    # Add a null-month row per customer to compute the cohort size in the same pass.
    months = concat("months", array(lit(None)))
    cohort_counts = (
        members.dropna()
        .join(activity, "customer_id", "left")
        .select("cohort_month", inline_outer(months))
        .groupBy("cohort_month", "order_month")
        .agg(count("*").alias("active_customers"), F.sum("count").alias("order_count"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        cohort_counts.withColumn("cohort_size", cohort_size)
        .filter(col("order_month").isNotNull())
        .select(
            "cohort_month",
            "order_month",
            "cohort_size",
            "active_customers",
            "order_count",
        )
        .withColumn("active_share", col("active_customers") / col("cohort_size"))
    )


def _extract_contacts(customers: DataFrame) -> DataFrame:
    """Return each customer's valid e-mails and addresses, prefixed by type so the two never match."""

    def normalize(column: str) -> Column:
        return lower(trim(column))

    email = normalize("email")
    address = normalize("address")
    contacts = array(
        when(
            email.contains("@") & ~email.endswith(".invalid"), concat(lit("e:"), email)
        ),
        when(address != "", concat(lit("a:"), address)),
    )
    return customers.select("customer_id", explode(contacts).alias("contact")).dropna()


def resolve_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers into connected components of accounts that share e-mails or addresses.

    Accounts that share a contact are linked to their minimum customer id rather than pairwise, so
    the edge count grows at most linearly with the record count.
    """
    contacts = _extract_contacts(customers)
    representatives = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("holder")
    )
    edges = salted_left_join(
        contacts.distinct(),
        representatives,
        "contact",
        find_hot_keys(contacts, "contact"),
        "customer_id",
    )
    roots = find_component_roots(edges, "customer_id", "holder").toDF(
        "customer_id", "group_id"
    )

    members = (
        customers.select("customer_id", col("customer_id").alias("group_id"))
        .dropna()
        .union(roots)
        .groupBy("customer_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    non_root_counts = roots.groupBy("group_id").count()
    joined_df = salted_left_join(
        members,
        non_root_counts,
        "group_id",
        find_hot_keys(roots, "group_id"),
        "customer_id",
    )
    return joined_df.select(
        "customer_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide reporting table: every current order with its customer's current details."""
    orders = load(spark, data_dir, "order_records")
    customers = load(spark, data_dir, "customer_records")
    return write_scratch_table(enrich_orders(orders, customers), "orders-enriched")


def gold_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention: how many customers of each sign-up month order in each month."""
    orders = load(spark, data_dir, "order_records")
    return build_cohorts(orders, load(spark, data_dir, "customer_records"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customers that a key check misses: accounts linked by e-mail or address."""
    return resolve_identity_groups(load(spark, data_dir, "customer_records"))
