"""Streaming business reports for the recharge platform.

Report tables store per-batch aggregates, so a key can appear in multiple batches and is summed on
read. Late data is never dropped: an order counts toward its event hour whenever it arrives.
"""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.provinces import Provinces
from tillstream.feeds.recharges import parse_orders_and_rejects, recharge_orders
from tillstream.functions.amounts import MONEY_TOTAL_TYPE, floor_div, sum_money
from tillstream.jobs.compaction import hourly_totals
from tillstream.jobs.recharge_reports import daily_counters, overview_counters
from tillstream.plans.recharge_totals import (
    roll_up_totals,
    aggregate_orders,
    with_failures,
    with_success_rate,
)
from tillstream.session import cached, run_concurrently
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.protocols import COUNTER_KEYS, BatchSink, KeyedSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import (
    StreamSettings,
    start_stream,
    start_validated_stream,
)
from tillstream.streaming.tally import RunningAggregate

OFFSETS_PER_BATCH = 300
OFFSET_BATCH_KEYS = ("offset_batch", "province")


def _failure_rows(cells: DataFrame) -> DataFrame:
    return with_failures(cells).select("hour", "province", "failures")


def _province_rows(cells: DataFrame) -> DataFrame:
    return with_success_rate(roll_up_totals(cells, "province")).drop("amount")


def _hourly_rows(cells: DataFrame) -> DataFrame:
    return roll_up_totals(cells, "hour").drop("successes")


# Each report is derived from a batch's totals per hour and province.
COUNTER_REPORTS = {
    "overview": lambda cells: overview_counters(roll_up_totals(cells)),
    "daily": daily_counters,
}
TABLE_REPORTS = {
    "failures": _failure_rows,
    "provinces": _province_rows,
    "hourly": _hourly_rows,
}


def start_recharge_monitor(
    topic: Topic, settings: StreamSettings, report: BatchSink, rejects: BatchSink
) -> StreamingQuery:
    """Append each batch's order count and successful amount per hour to ``report``."""

    def write_batch(orders: DataFrame, batch_id: int) -> None:
        report.append(aggregate_orders(orders, "hour").drop("successes"), batch_id)

    parsed = parse_orders_and_rejects(topic.stream(settings.batch_cap))
    return start_validated_stream(
        parsed, ["hour", "amount", "success"], write_batch, rejects, settings
    )


def start_recharge_reports(
    topic: Topic,
    settings: StreamSettings,
    provinces: Provinces,
    rejects: BatchSink,
    tables: Mapping[str, BatchSink] | None = None,
    counters: KeyedSink | None = None,
    counter_reports: Collection[str] = tuple(COUNTER_REPORTS),
) -> StreamingQuery:
    """Write the selected reports, reading and parsing each batch only once.

    ``tables`` maps report names to append sinks. Valid names are ``failures`` (per hour and
    province), ``provinces`` (with success rate) and ``hourly``. If given, ``counters`` receives the
    running totals of ``counter_reports``: ``overview``, ``daily`` or both.
    """
    tables = tables or {}
    unknown_reports = (tables.keys() - TABLE_REPORTS) | (
        set(counter_reports) - COUNTER_REPORTS.keys()
    )
    if unknown_reports:
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown_reports))}")
    running_totals = RunningAggregate(
        topic.spark, settings.state_path("counters"), COUNTER_KEYS, {"value": sum_money}
    )

    def append_table(name: str, cells: DataFrame, batch_id: int) -> None:
        tables[name].append(TABLE_REPORTS[name](cells), batch_id)

    def update_counters(cells: DataFrame, batch_id: int) -> None:
        increments = (COUNTER_REPORTS[name](cells) for name in counter_reports)
        counters.upsert(
            running_totals.add(reduce(DataFrame.union, increments), batch_id), batch_id
        )

    writers = [partial(append_table, name) for name in tables]
    if counters and counter_reports:
        writers.append(update_counters)

    def write_batch(orders: DataFrame, batch_id: int) -> None:
        with cached(aggregate_orders(orders, "day", "hour", "province")) as cells:
            run_concurrently(
                cells.sparkSession,
                [partial(writer, cells, batch_id) for writer in writers],
            )

    parsed = provinces.name(parse_orders_and_rejects(topic.stream(settings.batch_cap)))
    columns = ["day", "hour", "province", "amount", "success"]
    return start_validated_stream(parsed, columns, write_batch, rejects, settings)


def _assign_offset_batches(
    messages: DataFrame, provinces: Provinces, offsets_per_batch: int
) -> DataFrame:
    offset_batch = floor_div(col("msg_offset"), offsets_per_batch).alias("offset_batch")
    return provinces.name(recharge_orders(messages)).select(
        offset_batch, "province", "success"
    )


def _build_offset_batch_report(orders: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("orders"), F.sum("success").alias("successes")
    return with_success_rate(orders.groupBy(*OFFSET_BATCH_KEYS).agg(*agg_exprs))


def start_offset_batch_reports(
    topic: Topic,
    settings: StreamSettings,
    provinces: Provinces,
    report: KeyedSink,
    offsets_per_batch: int = OFFSETS_PER_BATCH,
) -> StreamingQuery:
    """Maintain a province success report for each range of ``offsets_per_batch`` partition offsets.

    This reports a backlog as if it were rate-limited to 100 messages per second with a three-second
    trigger, while processing it at full speed: one trigger covers many ``offset_batch`` values.
    On a live topic a lagging partition may add to any of them, so their full totals are upserted.
    """
    orders = _assign_offset_batches(
        topic.stream(settings.batch_cap), provinces, offsets_per_batch
    )
    return start_stream(
        _build_offset_batch_report(orders), report.upsert, settings, "update"
    )


def append_offset_batch_reports(
    replay: Replay, provinces: Provinces, report: BatchSink
) -> None:
    """Append the offset batch report for a replay, where no offset batch spans two triggers."""
    batched_orders = _assign_offset_batches(replay.rows, provinces, OFFSETS_PER_BATCH)
    start_stream(
        replay.in_order(batched_orders, "offset_batch"),
        lambda orders, batch_id: report.append(
            _build_offset_batch_report(orders), batch_id
        ),
        replay.settings,
    ).awaitTermination()


def roll_up_success_report(report_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate a success report by ``keys``. Rates are not additive, so they are recomputed."""
    agg_exprs = [F.sum(name).alias(name) for name in ("orders", "successes")]
    return with_success_rate(report_df.groupBy(*keys).agg(*agg_exprs))


def _unpivot_measures(report: str, df: DataFrame, *measures: str) -> DataFrame:
    df = df.withColumn("report", lit(report)).withColumnRenamed("hour", "period")
    keys = [name for name in ("report", "period", "province") if name in df.columns]
    wide_df = df.select(*keys, *(col(name).cast(MONEY_TOTAL_TYPE) for name in measures))
    return wide_df.unpivot(keys, list(measures), "measure", "value")


def combine_reports(
    counters: DataFrame, failures: DataFrame, provinces: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Combine the five stored reports into one row per report, period, province and measure."""
    is_daily = col("counter") == "daily"
    failure_totals = failures.groupBy("hour", "province").agg(
        F.sum("failures").alias("failures")
    )
    report_dfs = [
        counters.select(
            col("counter").alias("report"),
            when(is_daily, col("field")).alias("period"),
            when(is_daily, "orders").otherwise(col("field")).alias("measure"),
            "value",
        ),
        _unpivot_measures("failures", failure_totals, "failures"),
        _unpivot_measures(
            "provinces",
            roll_up_success_report(provinces, "province"),
            "orders",
            "success_rate",
        ),
        _unpivot_measures("hourly", hourly_totals(hourly), "orders", "amount"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select("report", "period", "province", "measure", "value")


def recharge_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monitor and return order count and amount per hour, summed across batches."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        report = BatchFolder(spark, replay.path("hourly"))
        replay.run(
            start_recharge_monitor, report, BatchFolder(spark, replay.path("rejects"))
        )
    return hourly_totals(report.read()).drop("partial_rows")


def recharge_monitor_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monitor with all five reports enabled and return the final metrics."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        tables = {name: BatchFolder(spark, replay.path(name)) for name in TABLE_REPORTS}
        counters = KeyedFolder(spark, replay.path("counters"), COUNTER_KEYS)
        rejects = BatchFolder(spark, replay.path("rejects"))
        provinces = Provinces.from_table(spark, data_dir)
        replay.run(start_recharge_reports, provinces, rejects, tables, counters)
    return combine_reports(
        counters.read(), **{name: table.read() for name, table in tables.items()}
    )


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, successes and success rate per province for each batch of 300 offsets."""
    with Replay(spark, data_dir, "recharge_messages") as replay:
        report = BatchFolder(spark, replay.path("provinces"))
        append_offset_batch_reports(
            replay, Provinces.from_table(spark, data_dir), report
        )
    return report.read().drop("batch_id").withColumnRenamed("offset_batch", "batch_id")
