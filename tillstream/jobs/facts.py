"""Recharge fact table with one typed row per order, so downstream reports can skip parsing."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillstream.feeds.provinces import Provinces
from tillstream.feeds.recharges import parse_orders_and_rejects
from tillstream.feeds.rejects import REJECT_COLUMNS, prune_columns
from tillstream.functions.times import parse_compact_date
from tillstream.session import new_scratch_path
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sources.tables import POSITION_KEYS, read_feed

_FACT_COLUMNS = [
    *POSITION_KEYS,
    "request_id",
    "day",
    "hour",
    "province",
    "amount",
    "success",
]


class FactTable:
    """Facts and rejects stored as two partitions of one table, sharing a single parse and commit.

    Facts are further partitioned by day. Rows with invalid dates go to the null partition, so
    malformed request IDs cannot create an unbounded number of partition directories.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotFolder(spark, path, partition_by=["kind", "request_date"])

    def rebuild(
        self, messages: DataFrame, provinces: Provinces, strict: bool = False
    ) -> None:
        """Overwrite the table with the orders and rejects parsed from ``messages``."""
        is_fact = isnull("reject_reason")
        rows = prune_columns(
            provinces.name(parse_orders_and_rejects(messages, strict)), *_FACT_COLUMNS
        ).withColumns(
            {
                "kind": when(is_fact, "fact").otherwise("reject"),
                "request_date": when(is_fact, parse_compact_date(col("day"))),
            }
        )
        self._table.replace(rows)

    def facts(self, day: datetime.date | None = None) -> DataFrame:
        """Read facts, pruning to a single partition if ``day`` is given."""
        facts = self._table.read().filter(col("kind") == "fact")
        if day is not None:
            facts = facts.filter(col("request_date") == day)
        return facts.select(*_FACT_COLUMNS)

    def rejects(self) -> DataFrame:
        return (
            self._table.read().filter(col("kind") == "reject").select(*REJECT_COLUMNS)
        )


def recharge_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with each order's time keys, province, amount and success flag."""
    table = FactTable(spark, new_scratch_path(spark, "recharge-facts"))
    table.rebuild(
        read_feed(spark, data_dir, "recharge"), Provinces.from_table(spark, data_dir)
    )
    return table.facts()
