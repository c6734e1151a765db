"""Daily recharge metrics, closed at midnight and restated for late-arriving orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from tillstream.feeds.recharges import read_named_orders
from tillstream.functions.amounts import sum_counts, sum_money
from tillstream.plans.recharge_totals import aggregate_orders
from tillstream.plans.recharge_trends import filter_valid_days
from tillstream.session import materialize, new_scratch_path
from tillstream.sinks.folders import DayFolder

_KEYS = ["date", "day", "province"]


def totals_by_lateness(enriched_orders: DataFrame) -> DataFrame:
    """Aggregate orders by valid day and province; ``is_late`` flags arrivals after that day."""
    arrivals = enriched_orders.withColumn(
        "arrival_date", col("arrived_at").cast("date")
    )
    totals = filter_valid_days(
        aggregate_orders(arrivals, "day", "province", "arrival_date")
    )
    is_late = col("arrival_date") > col("date")
    return materialize(
        totals.select(*_KEYS, "orders", "amount", is_late.alias("is_late"))
    )


def _figures(totals: DataFrame) -> DataFrame:
    is_on_time = ~col("is_late")
    return totals.groupBy(*_KEYS).agg(
        sum_counts(when(is_on_time, col("orders"))).alias("closed_orders"),
        sum_money(when(is_on_time, col("amount"))).alias("closed_amount"),
        sum_counts("orders").alias("final_orders"),
        sum_money("amount").alias("final_amount"),
        bool_or("is_late").alias("restated"),
    )


def _filter_changed_days(
    metrics: DataFrame, existing: DataFrame, columns: list[str]
) -> DataFrame:
    changed = metrics.join(existing, [*_KEYS, *columns], "left_anti")
    return metrics.join(changed.select("date"), "date", "left_semi")


class DailyFiguresTable:
    """Closed and final metrics per day and province.

    Both ``close`` and ``restate`` expect ``totals_by_lateness`` over the full order history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = DayFolder(spark, path, "date")

    def close(self, totals: DataFrame) -> None:
        """Publish on-time order totals for days that are new or were previously incomplete."""
        metrics = _figures(totals.filter(~col("is_late")))
        if self._table.exists():
            metrics = _filter_changed_days(
                metrics, self._table.read(), ["closed_orders", "closed_amount"]
            )
        self._table.replace_days(metrics)

    def restate(self, totals: DataFrame) -> None:
        """Add all late orders to the closed totals, rewriting only the changed date partitions."""
        existing = self._table.read()
        closed = existing.select(
            *_KEYS,
            col("closed_orders").alias("orders"),
            col("closed_amount").alias("amount"),
            lit(False).alias("is_late"),
        )
        metrics = _figures(closed.unionByName(totals.filter("is_late")))
        self._table.replace_days(
            _filter_changed_days(metrics, existing, ["final_orders", "final_amount"])
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("date")


def recharge_day_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics per province, both as first published and restated for late orders."""
    table = DailyFiguresTable(spark, new_scratch_path(spark, "daily-figures"))
    totals = totals_by_lateness(read_named_orders(spark, data_dir))
    table.close(totals)
    table.restate(totals)
    return table.read()
