"""Command and option definitions that convert CLI values into job arguments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.ip_ranges import IpRanges
from tillstream.feeds.provinces import Provinces
from tillstream.sinks.protocols import COUNTER_KEYS
from tillstream.sinks.targets import (
    open_batch_sink,
    open_keyed_sink,
    open_snapshot_sink,
)
from tillstream.sources.tables import read_messages
from tillstream.sources.topics import open_topic

Opener = Callable[[SparkSession, Any], Any]


class Option:
    """A ``--some-name`` flag for the job parameter ``some_name``; required without a ``default``."""

    def __init__(
        self, name: str, help_text: str, opener: Opener | None = None, **kwargs: Any
    ):
        self.name = name
        self.flag = f"--{name.replace('_', '-')}"
        self.parsing = {
            "help": help_text,
            "required": "default" not in kwargs,
            **kwargs,
        }
        self._opener = opener

    def resolve(self, spark: SparkSession, value: Any) -> Any:
        return self._opener(spark, value) if self._opener else value


@dataclass(frozen=True)
class Command:
    """A CLI subcommand.

    ``run`` receives ``options`` as keyword arguments, plus ``spark`` and ``settings`` if its
    signature declares them.
    """

    summary: str
    run: Callable[..., StreamingQuery | None]
    options: Sequence[Option]


def number(
    name: str, help_text: str, value_type: Callable[[str], object] = int
) -> Option:
    return Option(name, help_text, type=value_type, default=None)


def append_sink_option(name: str, description: str, **kwargs: Any) -> Option:
    help_text = f"{description}: a folder, jdbc:URL#table or console"
    return Option(name, help_text, open_batch_sink, **kwargs)


def snapshot_sink_option(name: str, description: str, **kwargs: Any) -> Option:
    help_text = f"{description}: a folder, jdbc:URL#table or console"
    return Option(name, help_text, open_snapshot_sink, **kwargs)


def upsert_sink_option(
    name: str, description: str, keys: Sequence[str] = COUNTER_KEYS, **kwargs: Any
) -> Option:
    redis_help = "redis://URL[#prefix], " if keys == COUNTER_KEYS else ""
    help_text = f"{description}: a folder, {redis_help}jdbc:URL#table or console"
    return Option(name, help_text, partial(open_keyed_sink, keys=keys), **kwargs)


def name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def key_value_option(
    name: str, help_text: str, opener: Opener | None = None, **kwargs: Any
) -> Option:
    """Build an option that parses ``NAME=VALUE`` pairs into a dict of resolved values."""

    def resolve_pairs(
        spark: SparkSession, pairs: list[tuple[str, str]]
    ) -> dict[str, Any]:
        return {key: opener(spark, value) if opener else value for key, value in pairs}

    kwargs.update(nargs="+", type=name_and_value, metavar="NAME=VALUE")
    return Option(name, help_text, resolve_pairs, **kwargs)


def stored(feed: str, **kwargs: Any) -> Option:
    help_text = f"the stored {feed} messages: Parquet files or the archive"
    return Option("messages", help_text, partial(read_messages, feed=feed), **kwargs)


TOPIC_OPTION = Option(
    "topic", "kafka://HOST:PORT/NAME or FOLDER[?batchBytes=N]", open_topic
)
RECHARGES_OPTION = stored("recharge")
TOPUPS_OPTION = stored("topup")
PROVINCES_OPTION = Option(
    "provinces", "the province dictionary file", Provinces.from_file
)
RANGES_OPTION = Option("ranges", "the address dictionary file", IpRanges.from_file)
COUNTERS_OPTION = upsert_sink_option("counters", "the counters")
REJECTS_OPTION = append_sink_option("rejects", "the malformed messages")

STREAM_OPTIONS = (
    Option(
        "checkpoint",
        "shared folder for the read position and state; reuse it to resume",
    ),
    number("batch_cap", "most messages (Kafka) or files (folder) per batch"),
    Option(
        "trigger_interval", "time between batches (default: 3 seconds)", default=None
    ),
    Option(
        "drain", "work off the backlog, then stop", action="store_true", default=None
    ),
    number("state_partitions", "tasks sharing the state; fixed by the first run"),
)
