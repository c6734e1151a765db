"""CLI commands for batch jobs over stored data."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstream.cli.options import (
    PROVINCES_OPTION,
    RECHARGES_OPTION,
    TOPUPS_OPTION,
    Command,
    Option,
    append_sink_option,
    key_value_option,
    snapshot_sink_option,
    stored,
)
from tillstream.feeds.provinces import Provinces
from tillstream.feeds.recharges import recharge_orders
from tillstream.feeds.topups import valid_topups
from tillstream.jobs.backfill import CategorySalesTable
from tillstream.jobs.compaction import compact_hourly_report, rebuild_hourly_report
from tillstream.jobs.export import export_query
from tillstream.jobs.facts import FactTable
from tillstream.jobs.outcomes import OutcomeTable
from tillstream.jobs.publish import publish_files
from tillstream.jobs.quarantine import quarantine_rejects
from tillstream.jobs.restatement import DailyFiguresTable, totals_by_lateness
from tillstream.jobs.rewind_correction import REPORT_GROUP, correct_rewinds
from tillstream.models.failure_risk import (
    build_order_features,
    score_failures,
    train_failure_model,
)
from tillstream.models.lapse_risk import (
    get_active_days,
    score_lapses,
    train_lapse_model,
)
from tillstream.queries import find_queries
from tillstream.sinks.folders import BatchFolder, KeyedFolder
from tillstream.sinks.protocols import COUNTER_KEYS, SnapshotSink
from tillstream.sources.tables import read_messages
from tillstream.sources.text import read_lines
from tillstream.sources.topics import open_topic


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: SnapshotSink
) -> None:
    output.replace(find_queries()[name](spark, data_dir))


def _build_facts(
    messages: DataFrame, provinces: Provinces, table: FactTable, strict: bool
) -> None:
    table.rebuild(messages, provinces, strict)


def _merge_outcomes(messages: DataFrame, table: OutcomeTable) -> None:
    table.merge(recharge_orders(messages))


def _restate_days(
    messages: DataFrame, provinces: Provinces, table: DailyFiguresTable
) -> None:
    totals = totals_by_lateness(provinces.name(recharge_orders(messages)))
    table.close(totals)
    table.restate(totals)


def _rebuild_report(messages: DataFrame, report: BatchFolder) -> None:
    rebuild_hourly_report(recharge_orders(messages), report)


def _compact_keyed(
    spark: SparkSession, table: str, keys: Sequence[str] = COUNTER_KEYS
) -> None:
    KeyedFolder(spark, table, keys).fold()


def _correct_rewinds(
    messages: DataFrame,
    saves: str,
    corrections: SnapshotSink,
    group: str = REPORT_GROUP,
) -> None:
    offset_history = messages.sparkSession.read.parquet(saves)
    correct_rewinds(recharge_orders(messages), offset_history, corrections, group)


def _load_category_sales(
    table: CategorySalesTable,
    files: DataFrame | None = None,
    messages: DataFrame | None = None,
) -> None:
    if files is not None:
        table.backfill(files)
    if messages is not None:
        table.merge(messages)


def _quarantine(
    spark: SparkSession, feeds: dict[str, str], quarantine: SnapshotSink
) -> None:
    messages_by_feed = {
        feed: read_messages(spark, path, feed) for feed, path in feeds.items()
    }
    quarantine_rejects(messages_by_feed, quarantine)


def _train_failures(messages: DataFrame, model: str) -> None:
    train_failure_model(build_order_features(recharge_orders(messages)), model)


def _score_failures(messages: DataFrame, model: str, output: SnapshotSink) -> None:
    output.replace(
        score_failures(build_order_features(recharge_orders(messages)), model)
    )


def _train_lapses(messages: DataFrame, cutoff: datetime.date, model: str) -> None:
    train_lapse_model(get_active_days(valid_topups(messages)), cutoff, model)


def _score_lapses(
    messages: DataFrame, cutoff: datetime.date, model: str, output: SnapshotSink
) -> None:
    output.replace(
        score_lapses(get_active_days(valid_topups(messages)), cutoff, model).drop(
            "lapsed"
        )
    )


_NEW_MODEL_OPTION = Option("model", "where to save the model; must not exist yet")
_SAVED_MODEL_OPTION = Option("model", "folder of the saved model")
_CUTOFF_OPTION = Option(
    "cutoff", "the first unknown day, as yyyy-MM-dd", type=datetime.date.fromisoformat
)

BATCH_COMMANDS = {
    "publish": Command(
        "load log files into a topic, one message per line",
        publish_files,
        [
            Option("paths", "UTF-8 text files, folders or patterns", nargs="+"),
            Option("topic_name", "the topic that the messages are for"),
            Option(
                "destination", "kafka://HOST:PORT or a folder of messages", open_topic
            ),
        ],
    ),
    "export": Command(
        "append the result of a named warehouse query to a reporting table",
        export_query,
        [
            Option("name", "the query's name in the settings file"),
            append_sink_option("target", "the reporting table"),
            Option(
                "settings_file", "TOML file of queries (default: bundled)", default=None
            ),
            key_value_option("parameters", "the query's parameters", default=None),
        ],
    ),
    "build-facts": Command(
        "rebuild the recharge fact table",
        _build_facts,
        [
            RECHARGES_OPTION,
            PROVINCES_OPTION,
            Option("table", "folder of the fact table", FactTable),
            Option(
                "strict",
                "fail at a malformed message",
                action="store_true",
                default=False,
            ),
        ],
    ),
    "merge-outcomes": Command(
        "merge recharge notifications into the table of latest outcomes",
        _merge_outcomes,
        [
            RECHARGES_OPTION,
            Option("table", "folder of the outcome table", OutcomeTable),
        ],
    ),
    "restate-days": Command(
        "close new days and restate those that got late recharges",
        _restate_days,
        [
            RECHARGES_OPTION,
            PROVINCES_OPTION,
            Option("table", "folder of the daily table", DailyFiguresTable),
        ],
    ),
    "category-sales": Command(
        "load daily category sales from log files, from the topic's messages, or both",
        _load_category_sales,
        [
            Option("table", "folder of the sales table", CategorySalesTable),
            Option("files", "the old log files", read_lines, nargs="+", default=None),
            stored("order", default=None),
        ],
    ),
    "rebuild-report": Command(
        "restore a lost hourly report from stored recharge messages",
        _rebuild_report,
        [
            RECHARGES_OPTION,
            Option("report", "an empty folder for the hourly report", BatchFolder),
        ],
    ),
    "compact-report": Command(
        "fold the hourly report's per-batch rows into one row per hour",
        compact_hourly_report,
        [Option("report", "folder of the hourly report", BatchFolder)],
    ),
    "compact-keyed": Command(
        "fold the upserts of a folder of counters or sessions into one row per key",
        _compact_keyed,
        [
            Option("table", "folder of the table"),
            Option(
                "keys",
                "its key columns (default: counter field)",
                nargs="+",
                default=None,
            ),
        ],
    ),
    "correct-rewinds": Command(
        "cancel what the hourly report counted again after a rewind",
        _correct_rewinds,
        [
            RECHARGES_OPTION,
            Option("saves", "Parquet files with the history of saved offsets"),
            snapshot_sink_option("corrections", "the corrections"),
            Option(
                "group",
                f"the report's consumer group (default: {REPORT_GROUP})",
                default=None,
            ),
        ],
    ),
    "quarantine": Command(
        "gather the malformed messages of the feeds in one table",
        _quarantine,
        [
            key_value_option(
                "feeds", "the stored messages of recharge, order and topup"
            ),
            snapshot_sink_option("quarantine", "the quarantine"),
        ],
    ),
    "train-failure-model": Command(
        "learn how likely a recharge is to fail",
        _train_failures,
        [RECHARGES_OPTION, _NEW_MODEL_OPTION],
    ),
    "score-failures": Command(
        "give recharge orders their risk of failure",
        _score_failures,
        [
            RECHARGES_OPTION,
            _SAVED_MODEL_OPTION,
            snapshot_sink_option("output", "the scores"),
        ],
    ),
    "train-lapse-model": Command(
        "learn which phones stop topping up",
        _train_lapses,
        [TOPUPS_OPTION, _CUTOFF_OPTION, _NEW_MODEL_OPTION],
    ),
    "score-lapses": Command(
        "give the active phones their risk of lapsing",
        _score_lapses,
        [
            TOPUPS_OPTION,
            _CUTOFF_OPTION,
            _SAVED_MODEL_OPTION,
            snapshot_sink_option("output", "the scores"),
        ],
    ),
    "query": Command(
        "run a ready-made query on a folder of raw tables",
        _run_query,
        [
            Option(
                "name",
                "one of: %(choices)s",
                choices=sorted(find_queries()),
                metavar="NAME",
            ),
            Option("data_dir", "the folder that holds <table>.parquet"),
            snapshot_sink_option("output", "the result", default="console"),
        ],
    ),
}
