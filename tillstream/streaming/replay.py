"""Run a streaming job over a stored table to backfill its outputs or test it on historical data."""

import math
from collections.abc import Callable
from contextlib import nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tillstream.filesystem import SharedPath, StagedFolder
from tillstream.operators.lookups import estimate_row_bytes
from tillstream.session import cached, new_scratch_path
from tillstream.sources.tables import SCHEMAS, read_table, table_path
from tillstream.sources.topics import FolderTopic
from tillstream.streaming.runner import StreamSettings

MIN_BATCHES = 3
_BATCH_BYTES_PER_CORE = 256 * 2**20
_INPUT_BYTES_PER_STATE_PARTITION = 4 * 2**30
_MIN_BYTES_PER_STATE_PARTITION = 2**19
_MIN_ROWS_PER_FILE = 15_000
# Bytes each ordered replay task sorts, caches or writes. Uncompressed, unlike the sizes above.
_BYTES_PER_RANGE = 64 * 2**20

StartJob = Callable[..., StreamingQuery]


class Replay:
    """Replays a stored table as micro-batches, with a new scratch directory for the outputs.

    Batch size depends on the cluster, so a larger table produces more batches, not larger ones.
    Staged data is deleted when the ``with`` block exits. List any ``other_tables`` whose rows are
    also passed to ``in_order``, so that the state partition count accounts for their size too.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, table: str, *other_tables: str
    ):
        self.rows = read_table(spark, data_dir, table)
        self._spark = spark
        self._schema = SCHEMAS[table]
        self._source = SharedPath(spark, table_path(data_dir, table))
        self._folder = new_scratch_path(spark, "replay")
        self._staged = StagedFolder(SharedPath(spark, self._folder))
        self._cores = spark.sparkContext.defaultParallelism
        input_bytes = self._source.size()
        self._batches = max(
            MIN_BATCHES, math.ceil(input_bytes / self._cores / _BATCH_BYTES_PER_CORE)
        )
        input_bytes += sum(
            SharedPath(spark, table_path(data_dir, name)).size()
            for name in other_tables
        )
        min_partitions = min(
            self._cores, 2 + input_bytes // _MIN_BYTES_PER_STATE_PARTITION
        )
        self.settings = StreamSettings(
            self.path("checkpoint"),
            drain=True,
            state_partitions=max(
                min_partitions, input_bytes // _INPUT_BYTES_PER_STATE_PARTITION
            ),
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *failure: object) -> None:
        self._staged.discard()

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def run(self, start: StartJob, *args: object) -> None:
        """Run ``start(topic, settings, *args)`` over the whole table, in arbitrary row order."""
        start(self.backlog(), self.settings, *args).awaitTermination()

    def backlog(self) -> FolderTopic:
        """Return the table as a rate-limited topic.

        The table is read in place unless it has only one or two files, which are split first.
        """
        num_files = len(self.rows.inputFiles())
        if num_files < MIN_BATCHES:
            return self.deliver(self.rows)
        files_per_batch = max(1, num_files // self._batches)
        return FolderTopic(
            self._spark, str(self._source), files_per_batch, self._schema, is_table=True
        )

    def deliver(self, df: DataFrame) -> FolderTopic:
        """Append ``df``, a subset of the table, to the staging topic and return that topic."""
        topic_dir = self._staged.path / "topic"
        rows_per_file = math.ceil(
            self._rows_per_batch / self._files_for(self._rows_per_batch)
        )
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(
            str(topic_dir)
        )
        files_per_batch = math.ceil(topic_dir.count_data_files() / self._batches)
        return FolderTopic(self._spark, str(topic_dir), files_per_batch, self._schema)

    def in_order(self, df: DataFrame, *sort_keys: str, cache: bool = True) -> DataFrame:
        """Stream ``df`` ordered by ``sort_keys`` across batches, but not within a batch.

        Pass parsed rows with only the columns the job needs. They are staged as range-partitioned
        files, and rows with equal sort keys share a batch. A replay can stage only once.
        Disable ``cache`` for unparsed rows, which are cheaper to reread than to cache.
        """
        staging_dir = str(self._staged.path)
        with cached(df) if cache else nullcontext():
            num_batches, ranges_per_batch = self._layout(df)
            df.repartitionByRange(
                num_batches * ranges_per_batch, *sort_keys
            ).write.parquet(staging_dir)
        self._staged.date_files_by_name()
        files_per_batch = math.ceil(self._staged.path.count_data_files() / num_batches)
        reader = self._spark.readStream.schema(df.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(staging_dir)

    def _layout(self, df: DataFrame) -> tuple[int, int]:
        """Return the number of batches and of range partitions per batch (at most one per core).

        Size is estimated from the rows, since file size is a poor proxy for in-memory size.
        """
        num_rows, total_bytes = df.agg(
            count("*"), zeroifnull(F.sum(estimate_row_bytes(df)))
        ).first()
        num_ranges = math.ceil(total_bytes / _BYTES_PER_RANGE)
        num_batches = max(MIN_BATCHES, math.ceil(num_ranges / self._cores))
        return num_batches, max(
            math.ceil(num_ranges / num_batches),
            self._files_for(num_rows // num_batches),
        )

    @cached_property
    def _rows_per_batch(self) -> int:
        return math.ceil(self.rows.count() / self._batches)

    def _files_for(self, rows_per_batch: int) -> int:
        """Return the file count per batch: one per core, or fewer to avoid small files."""
        return max(1, min(self._cores, rows_per_batch // _MIN_ROWS_PER_FILE))
