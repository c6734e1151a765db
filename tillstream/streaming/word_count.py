"""Streaming word count over lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.plans.words import count_words
from tillstream.sinks.console import Console
from tillstream.sinks.folders import SnapshotFolder
from tillstream.sinks.protocols import SnapshotSink
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream


def start_word_count(
    lines_df: DataFrame, settings: StreamSettings, sink: SnapshotSink | None = None
) -> StreamingQuery:
    """Start a word count query in complete output mode, writing to the console by default."""
    return start_stream(
        count_words(lines_df), (sink or Console()).replace, settings, "complete"
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored text lines as a stream and return the final word counts."""
    with Replay(spark, data_dir, "text_lines") as replay:
        sink = SnapshotFolder(spark, replay.path("counts"))
        start_word_count(
            replay.backlog().stream(), replay.settings, sink
        ).awaitTermination()
    return sink.read()
