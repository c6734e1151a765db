"""Configure and start streaming queries: batch size limit, trigger, checkpoint and state store."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.feeds.rejects import accepted, rejected, prune_columns
from tillstream.session import cached, session_settings
from tillstream.sinks.protocols import BatchSink

BatchWriter = Callable[[DataFrame, int], None]

_MILLISECONDS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000}
# Totals never expire, so keep state on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: Shared directory for offsets and all state. The job resumes from it and its
            outputs are tied to it, so a new checkpoint requires new outputs.
        batch_cap: Maximum messages (Kafka) or files (folder) per batch. Defaults to the topic's
            own limit, which is measured in bytes for a folder.
        trigger_interval: Processing-time interval between batches.
        drain: Process all available data in consecutive batches, then stop (``availableNow``).
        state_partitions: Number of state store partitions, fixed by the first run. Defaults to the
            session's ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    batch_cap: int | None = None
    trigger_interval: str = "3 seconds"
    drain: bool = False
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        for name in ("batch_cap", "state_partitions"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    def trigger_seconds(self) -> float:
        count, unit = self.trigger_interval.lower().split()
        return float(count) * _MILLISECONDS[unit.removesuffix("s")] / 1000

    def state_path(self, name: str) -> str:
        """Return the path of a job-managed state table under the checkpoint directory."""
        return f"{self.checkpoint}/tables/{name}"


def start_stream(
    df: DataFrame,
    write_batch: BatchWriter,
    settings: StreamSettings,
    output_mode: str = "append",
    sql_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch of ``df``. Offsets are committed after it returns.

    ``sql_conf`` applies to this stream only; values the user set on the session take precedence.
    """
    spark = df.sparkSession
    defaults = {**_STATE_STORE_DEFAULTS, **(sql_conf or {})}
    resolved_conf = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    if settings.state_partitions:
        resolved_conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{settings.checkpoint}/stream")
    )
    with session_settings(spark, resolved_conf):
        if settings.drain:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(processingTime=settings.trigger_interval).start()


def start_validated_stream(
    parsed: DataFrame,
    columns: Sequence[str],
    write_valid: BatchWriter,
    rejects: BatchSink,
    settings: StreamSettings,
) -> StreamingQuery:
    """Route invalid rows to ``rejects`` and the ``columns`` of valid rows to ``write_valid``.

    Each batch is cached so that it is read and parsed only once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejects.append(rejected(batch_df), batch_id)
            write_valid(accepted(batch_df), batch_id)

    return start_stream(prune_columns(parsed, *columns), write_batch, settings)
