"""Conversion funnel for signed-in shop visitors: first page view, add to cart, payment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from tillstream.session import materialize
from tillstream.sources.tables import read_table


def _find_next_action(
    previous_steps: DataFrame, actions: DataFrame, action_type: str
) -> DataFrame:
    """Return each user's earliest ``action_type`` action strictly after their previous step."""
    return materialize(
        actions.filter(col("action_type") == action_type)
        .select("user_id", "logged_at")
        .join(previous_steps, "user_id")
        .filter("logged_at > at")
        .groupBy("user_id", "entered_at", "region_name")
        .agg(F.min("logged_at").alias("at"))
    )


def build_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Count users who viewed, then added to cart, then paid, by day and region of their first view.

    Each step is a per-user minimum, so high-volume users such as crawlers never have their actions
    sorted or collected. Ties for the first view are broken by region name, with nulls last.
    """
    actions = actions.dropna(subset=["user_id", "logged_at"])
    first_view = F.min(struct("logged_at", isnull("region_name"), "region_name"))
    funnel_entries = materialize(
        actions.filter(col("action_type") == "view")
        .groupBy("user_id")
        .agg(first_view.alias("view"))
        .selectExpr(
            "user_id",
            "view.logged_at entered_at",
            "view.region_name",
            "view.logged_at at",
        )
    )
    cart_adds = _find_next_action(funnel_entries, actions, "add_to_cart")
    payments = _find_next_action(cart_adds, actions, "pay")
    viewed, carted, paid = (
        df.withColumn("step", lit(step))
        for step, df in enumerate((funnel_entries, cart_adds, payments))
    )
    seconds_to_pay = when(
        col("step") == 2, (col("at") - col("entered_at")).cast("decimal(20,6)")
    )
    step_names = enumerate(("viewers", "carted", "paid"))
    return (
        viewed.union(carted)
        .union(paid)
        .groupBy(col("entered_at").cast("date").alias("entry_day"), "region_name")
        .agg(
            *(count_if(col("step") == step).alias(name) for step, name in step_names),
            try_divide(
                F.sum(seconds_to_pay).cast("double"), count(seconds_to_pay)
            ).alias("avg_seconds_to_pay"),
        )
    )


def site_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report add-to-cart and payment conversions for new visitors by day and region."""
    return build_purchase_funnel(read_table(spark, data_dir, "activity_log"))
