"""Directory-based Parquet tables with atomic, idempotent batch writes.

Each write is staged in a hidden directory and renamed to ``batch_id=N`` on completion, so readers
never see partial writes and no file is overwritten. Like Spark checkpoints, this requires a file
system with atomic renames and a single writer per table.

A long-running writer deletes only the superseded directories it created. ``superseded()`` lists
those left by earlier runs for a retention job. Once a table can contain stale rows, a guard file
is added so that plain Parquet readers fail instead of double-counting.
"""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from tillstream.filesystem import SharedPath, StagedFolder
from tillstream.session import stream_id

_COMMIT_METADATA_FILE = "_commit.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_GUARD_FILE = "layout=versioned/read-with-tillstream.parquet"
_GUARD_TEXT = (
    "This folder also holds outdated rows. Read it through tillstream.sinks.folders.\n"
)


class _Commits:
    """Manages the ``batch_id=N`` commit directories under a root path."""

    def __init__(
        self, root: SharedPath, partition_by: Sequence[str], cleanup_enabled: bool
    ):
        self.root = root
        self._partition_by = list(partition_by)
        self._clears_own = cleanup_enabled
        self._own: dict[int, StagedFolder] = {}

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def ids(self, before: int | None = None) -> list[int]:
        batch_ids = sorted(map(int, self.root.partition_values("batch_id")))
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def _description(self, batch_id: int) -> dict:
        return json.loads(
            (self.root / f"batch_id={batch_id}/{_COMMIT_METADATA_FILE}").read_text()
        )

    def write(self, rows: DataFrame, batch_id: int, gather: bool = True) -> None:
        target = self.root / f"batch_id={batch_id}"
        query_id = stream_id(rows.sparkSession)
        if target.exists():
            existing_metadata = self._description(batch_id)
            columns = StructType.fromJson(existing_metadata["schema"]).names
            if existing_metadata["stream"] != query_id or columns != rows.columns:
                raise ValueError(
                    f"{self.root} belongs to another checkpoint or another output"
                )
            # A stateful query only commits state when its output is consumed, even on replay.
            rows.write.format("noop").mode("append").save()
            return
        if self._partition_by and gather:
            rows = rows.hint("rebalance", *self._partition_by)
        staging_dir = StagedFolder(self.root)
        try:
            rows.write.partitionBy(*self._partition_by).parquet(str(staging_dir.path))
            metadata = {"schema": rows.schema.jsonValue(), "stream": query_id}
            (staging_dir.path / _COMMIT_METADATA_FILE).create_text(json.dumps(metadata))
            staging_dir.publish(target)
        except Exception:
            staging_dir.discard()
            raise
        if self._clears_own:
            self._own[batch_id] = staging_dir

    def read(
        self, ids: Sequence[int], subdirs: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given commits, or only ``subdirs`` within them, with a ``batch_id`` column."""
        if not ids:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        schema = StructType.fromJson(self._description(ids[-1])["schema"]).add(
            "batch_id", "long"
        )
        reader = self.root.spark.read.schema(schema).option("basePath", str(self.root))
        paths = map(self.folder, ids) if subdirs is None else subdirs
        return reader.parquet(*paths).select(*(f"`{name}`" for name in schema.names))

    def discard_own(self, through: int) -> None:
        for batch_id in [owned_id for owned_id in self._own if owned_id <= through]:
            self._own.pop(batch_id).discard()


class _FolderTable:
    """Base class for tables stored as numbered commits. Subclasses define how they are merged."""

    _REPLACES_ROWS = False

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._commits = _Commits(
            SharedPath(spark, path), partition_by, self._REPLACES_ROWS
        )
        self._last_written: int | None = None

    def exists(self, before: int | None = None) -> bool:
        """Return whether any commit exists, optionally with a batch ID less than ``before``."""
        return bool(self._commits.ids(before))

    def next_batch_id(self) -> int:
        # Use the cached ID to avoid relisting: a stream adds thousands of directories per day.
        last_id = self._last_written
        if last_id is None or (self._commits.root / f"batch_id={last_id + 1}").exists():
            last_id = max(self._commits.ids(), default=-1)
        return last_id + 1

    def _stop_plain_readers(self) -> None:
        guard_file = self._commits.root / _GUARD_FILE
        if not guard_file.exists():
            guard_file.create_text(_GUARD_TEXT)

    def _write(self, rows: DataFrame, batch_id: int | None, gather: bool = True) -> int:
        next_id = self.next_batch_id()
        if next_id == 0 and self._commits.root.count_data_files(".parquet"):
            raise ValueError(
                f"{self._commits.root} holds a table without batches; choose another"
            )
        if batch_id is None:
            batch_id = next_id
        elif batch_id < next_id - 1:
            raise ValueError(
                f"{self._commits.root} is already past batch {batch_id}; "
                "it was written under another checkpoint"
            )
        if self._REPLACES_ROWS and next_id > 0:
            self._stop_plain_readers()
        self._commits.write(rows, batch_id, gather)
        self._last_written = batch_id
        return batch_id


class SnapshotFolder(_FolderTable):
    """A snapshot table where each write replaces the entire contents."""

    _REPLACES_ROWS = True
    KEPT_FOR_READERS = 20

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._commits.discard_own(
            through=self._write(rows, batch_id) - self.KEPT_FOR_READERS
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest with a batch ID less than ``before``."""
        return self._commits.read(self._commits.ids(before)[-1:]).drop("batch_id")

    def superseded(self) -> list[str]:
        return [self._commits.folder(batch_id) for batch_id in self._commits.ids()[:-1]]


class DayFolder(_FolderTable):
    """A date-partitioned table where each write overwrites only the partitions it contains."""

    _REPLACES_ROWS = True

    def __init__(self, spark: SparkSession, path: str, day: str):
        super().__init__(spark, path, partition_by=[day])
        self.day = day

    def replace_days(self, rows: DataFrame) -> None:
        self._write(rows, None)

    def _versions(self, batch_ids: Iterable[int]) -> dict[str, list[str]]:
        versions: dict[str, list[str]] = {}
        for batch_id in batch_ids:
            commit_dir = self._commits.root / f"batch_id={batch_id}"
            for day in commit_dir.partition_values(self.day):
                versions.setdefault(day, []).append(f"{commit_dir}/{self.day}={day}")
        return versions

    def read(self, days_of: DataFrame | None = None) -> DataFrame:
        """Read all date partitions, or only those present in ``days_of``.

        Dates have low cardinality, so they are safe to collect to the driver.
        """
        batch_ids = self._commits.ids()
        versions = self._versions(batch_ids)
        if days_of is not None:
            days = days_of.select(col(self.day).cast("string")).distinct().collect()
            requested_days = {day or _NULL_PARTITION for (day,) in days}
            versions = {
                day: paths for day, paths in versions.items() if day in requested_days
            }
        latest_paths = [paths[-1] for paths in versions.values()]
        return self._commits.read(batch_ids, latest_paths).drop("batch_id")

    def superseded(self) -> list[str]:
        versions = self._versions(self._commits.ids())
        return [path for paths in versions.values() for path in paths[:-1]]


class _LogFolder(_FolderTable):
    """A log-structured table whose older commits can be compacted into one."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path, partition_by)
        compacted_dir = self._commits.root / "_compacted"
        self._compacted = _Commits(compacted_dir, partition_by, self._REPLACES_ROWS)

    def _live(self, before: int | None = None) -> tuple[list[int], list[int]]:
        base_ids = self._compacted.ids(before)[-1:]
        return base_ids, [
            n for n in self._commits.ids(before) if n > max(base_ids, default=-1)
        ]

    def _rows(self, before: int | None = None) -> DataFrame:
        base_ids, delta_ids = self._live(before)
        if not base_ids:
            return self._commits.read(delta_ids)
        df = self._compacted.read(base_ids)
        if delta_ids:
            df = df.unionByName(self._commits.read(delta_ids), allowMissingColumns=True)
        return df

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact all rows with ``merge_fn``. No-op if nothing was committed since the last run.

        Readers see the old rows until compaction completes, and the writer can keep running.
        """
        base_ids, delta_ids = self._live()
        if not base_ids and not delta_ids:
            raise FileNotFoundError(f"nothing has been written to {self._commits.root}")
        if delta_ids:
            compacted = merge_fn(self._rows(before=delta_ids[-1] + 1))
            self._stop_plain_readers()
            self._compacted.write(compacted.drop("batch_id"), delta_ids[-1])

    def superseded(self) -> list[str]:
        """List obsolete directories. The latest batch is retained for replay detection."""
        base_ids = self._compacted.ids()
        stale_ids = [
            n for n in self._commits.ids()[:-1] if n <= max(base_ids, default=-1)
        ]
        return [
            *map(self._commits.folder, stale_ids),
            *map(self._compacted.folder, base_ids[:-1]),
        ]


class BatchFolder(_LogFolder):
    """An append-only table. Until compacted, it is plain Parquet partitioned by ``batch_id``."""

    def append(
        self, rows: DataFrame, batch_id: int | None = None, gather: bool = True
    ) -> None:
        """Append rows. ``gather`` rebalances by the partition columns to write fewer files."""
        self._write(rows, batch_id, gather)

    def read(self, before: int | None = None) -> DataFrame:
        """Read rows with their ``batch_id``, optionally limited to IDs less than ``before``."""
        return self._rows(before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch without listing the other commit directories."""
        return self._commits.read([batch_id]).drop("batch_id")


class KeyedFolder(_LogFolder):
    """A merge-on-read table with one row per key. Upsert cost scales with the changed rows only.

    Upserts are appended to a log, and reads return the latest row per key. A row with ``deleted``
    set to true is a tombstone for its key. Compact periodically with ``fold`` to keep reads fast.
    For tables with few keys, set ``compact_every`` to have the writer compact every N batches.
    """

    _REPLACES_ROWS = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int | None = None,
    ):
        super().__init__(spark, path)
        self._keys = list(keys)
        self._compact_every = compact_every

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        batch_count = self._write(rows, batch_id) + 1
        if self._compact_every and batch_count % self._compact_every == 0:
            self.fold()

    def fold(self) -> None:
        """Compact the upsert log to one row per key. Safe to run alongside an active writer."""
        base_ids, _ = self._live()
        self.compact(
            lambda changelog: self._latest(changelog).sortWithinPartitions(*self._keys)
        )
        for base_id in base_ids:
            self._commits.discard_own(through=base_id - 1)
            self._compacted.discard_own(through=base_id - 1)

    def _latest(self, changelog: DataFrame) -> DataFrame:
        columns = [name for name in changelog.columns if name != "batch_id"]
        agg_exprs = [
            max_by(c, "batch_id").alias(c) for c in columns if c not in self._keys
        ]
        latest = changelog.groupBy(*self._keys).agg(*agg_exprs).select(*columns)
        return latest.filter(~col("deleted")) if "deleted" in columns else latest

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally limited to batch IDs less than ``before``."""
        return self._latest(self._rows(before)).drop("deleted")
