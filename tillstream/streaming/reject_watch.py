"""Stream a feed's malformed messages to the console to help debug a faulty producer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.rejects import rejected
from tillstream.jobs.quarantine import PARSERS
from tillstream.session import cached
from tillstream.sinks.console import Console
from tillstream.sinks.folders import BatchFolder
from tillstream.sinks.protocols import BatchSink
from tillstream.sources.topics import Topic
from tillstream.streaming.replay import Replay
from tillstream.streaming.runner import StreamSettings, start_stream


def start_reject_watch(
    topic: Topic, settings: StreamSettings, feed: str, counts: BatchSink
) -> StreamingQuery:
    """Print rejected records in full on the executors and append per-batch counts by reason."""

    def write_batch(rejects: DataFrame, batch_id: int) -> None:
        with cached(rejects):
            counts.append(rejects.groupBy("reject_reason").count(), batch_id)
            Console(rows_in_one_place=0).append(rejects, batch_id)

    return start_stream(
        rejected(PARSERS[feed](topic.stream(settings.batch_cap))), write_batch, settings
    )


def stream_reject_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the top-up topic, print malformed messages and return their count by reject reason."""
    with Replay(spark, data_dir, "topup_messages") as replay:
        counts = BatchFolder(spark, replay.path("counts"))
        replay.run(start_reject_watch, "topup", counts)
    return counts.read().groupBy("reject_reason").agg(F.sum("count").alias("rejects"))
