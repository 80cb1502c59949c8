"""Customer hierarchies and identity resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import CONVERTED, coalesce_zero, total
from tallylake.operators.graphs import connected_components, resolve_roots
from tallylake.operators.joins import join_dimension, join_skewed
from tallylake.operators.versions import drop_null_keys
from tallylake.revenue import commission
from tallylake.revenue.measures import CUSTOMER_COLUMN, is_billable
from tallylake.session import materialize


def get_parent_by_key(dim_customer: DataFrame) -> DataFrame:
    """Return one `parent_name` per business key, using the minimum if the manually maintained dimension has several."""
    return dim_customer.groupBy("business_key").agg(
        F.min("parent_name").alias("parent_name")
    )


def aggregate_revenue_by_parent(
    subscriptions: DataFrame,
    payments: DataFrame,
    rates: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Aggregate subscription revenue and converted commission per parent company and year."""
    group_keys = ["business_key", "revenue_year"]
    subscription_totals = subscriptions.groupBy(
        F.col("erp_id").alias(group_keys[0]),
        F.year("revenue_date").alias(group_keys[1]),
    ).agg(total("mrr").alias("subscription_usd"))
    commission_totals = commission.convert_commission(
        payments.withColumn("revenue_year", F.year("payment_date")), rates, group_keys
    )
    combined_revenue = subscription_totals.unionByName(
        commission_totals, allowMissingColumns=True
    )
    return (
        join_dimension(
            combined_revenue, get_parent_by_key(dim_customer), "business_key"
        )
        .groupBy("parent_name", "revenue_year")
        .agg(
            coalesce_zero(total("subscription_usd")).alias("subscription_usd"),
            coalesce_zero(F.sum("commission_usd"), CONVERTED).alias("commission_usd"),
            coalesce_zero(
                F.sum(F.col("unconverted_rows") + F.col("conflict_rows")), "bigint"
            ).alias("unconverted_rows"),
        )
    )


def resolve_ultimate_parents(dim_customer: DataFrame) -> DataFrame:
    """Resolve each business's hierarchy root and `depth`; set `in_loop` if a cycle leaves it without a root."""
    parent_edges = (
        drop_null_keys(dim_customer, ["business_name"])
        .groupBy(F.col("business_name").alias("node"))
        .agg(F.min(F.nullif("parent_name", "business_name")).alias("parent"))
    )
    return resolve_roots(parent_edges).select(
        F.col("node").alias("business_name"),
        F.col("parent").alias("parent_name"),
        F.col("root").alias("ultimate_parent"),
        "depth",
        F.col("root").isNull().alias("in_loop"),
    )


def build_identity_groups(facts: DataFrame) -> DataFrame:
    """Group customer names that share ERP ids, directly or transitively.

    Each name is linked only to the minimum name for each of its ids, so the edge count for a widely
    shared id grows linearly with its names rather than quadratically.
    """
    accounts = materialize(
        drop_null_keys(facts, [CUSTOMER_COLUMN])
        .groupBy(CUSTOMER_COLUMN, "erp_id")
        .agg(F.min(F.when(is_billable(), F.col("revenue_date"))).alias("first_billed"))
    )
    accounts_with_id = drop_null_keys(accounts, ["erp_id"])
    min_name_by_id = accounts_with_id.groupBy("erp_id").agg(
        F.min(CUSTOMER_COLUMN).alias("right")
    )
    edges = join_skewed(
        accounts_with_id.withColumnRenamed(CUSTOMER_COLUMN, "left"),
        min_name_by_id,
        ["erp_id"],
        "inner",
    )
    components = connected_components(edges).withColumnRenamed("node", CUSTOMER_COLUMN)
    customers = accounts.groupBy(CUSTOMER_COLUMN).agg(
        F.min("first_billed").alias("first_billed")
    )
    members = customers.join(components, CUSTOMER_COLUMN, "left").withColumn(
        "group_name", F.coalesce("leader", CUSTOMER_COLUMN)
    )
    groups = members.groupBy("group_name").agg(
        F.count("*").alias("group_size"),
        F.min("first_billed").alias("group_cohort_month"),
    )
    return join_skewed(members, groups, ["group_name"]).select(
        CUSTOMER_COLUMN, *groups.columns
    )
