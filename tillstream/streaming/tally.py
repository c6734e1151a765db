"""Running aggregates for jobs that write multiple outputs per batch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit

from tillstream.operators.running import Aggregate
from tillstream.sinks.folders import SnapshotFolder


class RunningAggregate:
    """Running sums or maxima per key across all batches so far.

    Intended for low-cardinality keys, since the full state is rewritten on every batch. Each batch
    builds on the previous snapshot, so adding a batch is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        aggregations: Mapping[str, Aggregate],
    ):
        self._versions = SnapshotFolder(spark, path)
        self._keys = keys
        self._figures = aggregations

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been merged."""
        return self._versions.next_batch_id() > batch_id

    def before(self, batch_id: int) -> DataFrame | None:
        """Return the snapshot preceding ``batch_id``, or None for the first batch."""
        if not self._versions.exists(before=batch_id):
            return None
        return self._versions.read(before=batch_id).drop("changed")

    def add(
        self, df: DataFrame, batch_id: int, derived: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Merge a batch into the state and return the updated aggregates for the batch's keys.

        Columns in ``derived`` are computed from the new aggregates before the snapshot is written.
        """
        df = df.select(*self._keys, *self._figures, lit(True).alias("changed"))
        previous_totals = self.before(batch_id)
        if previous_totals is not None:
            df = df.unionByName(previous_totals.withColumn("changed", lit(False)))
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in self._figures.items()]
        totals = df.groupBy(*self._keys).agg(
            *agg_exprs, bool_or("changed").alias("changed")
        )
        if derived:
            totals = totals.withColumns(dict(derived))
        self._versions.replace(totals, batch_id)
        return self._versions.read().filter("changed").drop("changed")
