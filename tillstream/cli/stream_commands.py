"""CLI commands for streaming jobs. Each also accepts ``STREAM_OPTIONS``."""

from decimal import Decimal

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.cli.options import (
    COUNTERS_OPTION,
    PROVINCES_OPTION,
    RANGES_OPTION,
    REJECTS_OPTION,
    TOPIC_OPTION,
    Command,
    Option,
    append_sink_option,
    number,
    key_value_option,
    snapshot_sink_option,
    upsert_sink_option,
)
from tillstream.sinks.protocols import BatchSink, SnapshotSink
from tillstream.sinks.targets import open_batch_sink
from tillstream.sources.tables import FEEDS
from tillstream.sources.text import stream_lines
from tillstream.sources.topics import Topic, open_topic
from tillstream.streaming.archive import Archive, start_archive
from tillstream.streaming.buyer_sessions import SessionTable, start_buyer_sessions
from tillstream.streaming.hourly_close import start_hourly_close
from tillstream.streaming.limit_alerts import start_limit_alerts
from tillstream.streaming.pacing import CappedLog, start_capped_log
from tillstream.streaming.recharge_dedup import start_recharge_dedup
from tillstream.streaming.recharge_live import (
    WINDOW_KEYS,
    start_failure_counters,
    start_leaderboard,
    start_sliding_success,
)
from tillstream.streaming.recharge_monitor import (
    COUNTER_REPORTS,
    OFFSET_BATCH_KEYS,
    start_offset_batch_reports,
    start_recharge_monitor,
    start_recharge_reports,
)
from tillstream.streaming.recovery import start_sales_ledger
from tillstream.streaming.reject_watch import start_reject_watch
from tillstream.streaming.request_matching import start_request_matching
from tillstream.streaming.runner import StreamSettings
from tillstream.streaming.sales_monitor import (
    BUYER_KEYS,
    start_buyer_estimates,
    start_sales_monitor,
)
from tillstream.streaming.tap import GroupOffsets, start_tap
from tillstream.streaming.topup_monitor import start_topup_monitor
from tillstream.streaming.word_count import start_word_count


def _count_words(
    spark: SparkSession, settings: StreamSettings, source: str, output: SnapshotSink
) -> StreamingQuery:
    return start_word_count(
        stream_lines(spark, source, settings.batch_cap), settings, output
    )


def _tap(
    topic: Topic,
    settings: StreamSettings,
    group: str,
    offsets: str,
    output: BatchSink | None = None,
) -> StreamingQuery:
    return start_tap(
        topic, settings, GroupOffsets.open(topic.spark, offsets, group), output
    )


STREAM_COMMANDS = {
    "recharge-monitor": Command(
        "append recharge orders and amount per hour, batch by batch",
        start_recharge_monitor,
        [
            TOPIC_OPTION,
            append_sink_option("report", "the hourly report"),
            REJECTS_OPTION,
        ],
    ),
    "recharge-reports": Command(
        "run the recharge monitor with any of its five reports",
        start_recharge_reports,
        [
            TOPIC_OPTION,
            PROVINCES_OPTION,
            REJECTS_OPTION,
            key_value_option(
                "tables",
                "for failures, provinces or hourly",
                open_batch_sink,
                default=None,
            ),
            upsert_sink_option("counters", "the running totals", default=None),
            Option(
                "counter_reports",
                "which totals to keep (default: both)",
                nargs="+",
                choices=list(COUNTER_REPORTS),
                default=None,
            ),
        ],
    ),
    "sales-monitor": Command(
        "keep counters of sales in total, by category and by province",
        start_sales_monitor,
        [TOPIC_OPTION, RANGES_OPTION, COUNTERS_OPTION, REJECTS_OPTION],
    ),
    "topup-monitor": Command(
        "keep counters of top-ups per day, and per month and phone",
        start_topup_monitor,
        [TOPIC_OPTION, COUNTERS_OPTION, REJECTS_OPTION],
    ),
    "word-count": Command(
        "keep a running count of every word",
        _count_words,
        [
            Option("source", "socket://HOST:PORT or a folder that receives text files"),
            snapshot_sink_option("output", "the counts", default="console"),
        ],
    ),
    "tap": Command(
        "emit a topic's raw payloads from a group's saved offsets on",
        _tap,
        [
            TOPIC_OPTION,
            Option("group", "the consumer group"),
            Option("offsets", "the offset store: a folder or jdbc:URL#table"),
            append_sink_option(
                "output",
                "the payloads, unless the tasks are to print them",
                default=None,
            ),
        ],
    ),
    "archive": Command(
        "land topics in one table, every message once",
        start_archive,
        [
            key_value_option("topics", "the topic of each feed", open_topic),
            Option("archive", "folder of the archive", Archive),
        ],
    ),
    "partition-cap": Command(
        "pass topics on under a cap of messages per partition, and keep a ledger",
        start_capped_log,
        [
            key_value_option("topics", "the topic of each feed", open_topic),
            Option("log", "folder for the messages and the ledger", CappedLog),
            number("rate", "messages per partition and second (default: 100)"),
            Option(
                "paced",
                "pass on one batch per interval",
                action="store_true",
                default=None,
            ),
        ],
    ),
    "reject-watch": Command(
        "print a feed's malformed messages and count them by reason",
        start_reject_watch,
        [
            TOPIC_OPTION,
            Option("feed", "what the topic carries", choices=FEEDS),
            append_sink_option("counts", "each batch's counts", default="console"),
        ],
    ),
    "batch-reports": Command(
        "keep a province success report for every stretch of offsets",
        start_offset_batch_reports,
        [
            TOPIC_OPTION,
            PROVINCES_OPTION,
            upsert_sink_option("report", "the report", OFFSET_BATCH_KEYS),
            number("offsets_per_batch", "length of a stretch (default: 300)"),
        ],
    ),
    "failure-counters": Command(
        "keep counters of failed recharges per hour and province",
        start_failure_counters,
        [TOPIC_OPTION, PROVINCES_OPTION, COUNTERS_OPTION],
    ),
    "leaderboard": Command(
        "keep a board of the busiest provinces",
        start_leaderboard,
        [
            TOPIC_OPTION,
            PROVINCES_OPTION,
            snapshot_sink_option("board", "the board"),
            number("k", "places (default: 10)"),
        ],
    ),
    "sliding-success": Command(
        "track each province's success over the last hour",
        start_sliding_success,
        [
            TOPIC_OPTION,
            PROVINCES_OPTION,
            upsert_sink_option("windows", "the windows", WINDOW_KEYS),
        ],
    ),
    "recharge-dedup": Command(
        "pass on each distinct recharge order once",
        start_recharge_dedup,
        [TOPIC_OPTION, append_sink_option("clean", "the orders that pass")],
    ),
    "request-matching": Command(
        "match submissions with notifications and expose the unanswered",
        start_request_matching,
        [
            TOPIC_OPTION,
            append_sink_option("matches", "all submissions with their answers"),
            append_sink_option("alerts", "the unanswered submissions"),
            number("patience_seconds", "how long an answer may take (default: 1800)"),
            number(
                "disorder_seconds", "how far time stamps may step back (default: 60)"
            ),
            number(
                "idle_seconds",
                "the longest wait for a lagging partition (default: 21600)",
            ),
        ],
    ),
    "hourly-close": Command(
        "close each hour of sales and set later sales aside",
        start_hourly_close,
        [
            TOPIC_OPTION,
            append_sink_option("report", "the hourly figures"),
            append_sink_option("late_sales", "the late sales"),
            number(
                "grace_seconds",
                "how long an hour stays open after its end (default: 600)",
            ),
        ],
    ),
    "buyer-sessions": Command(
        "group each address's orders into buying sessions",
        start_buyer_sessions,
        [
            TOPIC_OPTION,
            Option("sessions", "folder of the session table", SessionTable),
            number(
                "address_groups",
                "about one per 100 addresses to come; fixed by the first run",
            ),
        ],
    ),
    "buyer-estimates": Command(
        "estimate distinct buyers per day and province",
        start_buyer_estimates,
        [
            TOPIC_OPTION,
            RANGES_OPTION,
            upsert_sink_option("estimates", "the estimates", BUYER_KEYS),
        ],
    ),
    "sales-ledger": Command(
        "record what each batch consumed of every order partition",
        start_sales_ledger,
        [TOPIC_OPTION, append_sink_option("ledger", "the ledger")],
    ),
    "limit-alerts": Command(
        "alert when a phone's top-ups in a month first exceed a limit",
        start_limit_alerts,
        [
            TOPIC_OPTION,
            append_sink_option("alerts", "the alerts"),
            number("limit", "(default: 500)", Decimal),
        ],
    ),
}
