"""Console sink for monitoring job output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row

from tillstream.session import cached, expose_package_to_workers


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        line = "\t".join("NULL" if value is None else str(value) for value in row)
        print(f"{line}\n", end="", flush=True)


class Console:
    """A batch, keyed or snapshot sink that prints a header followed by tab-separated rows.

    Unlike Spark's console sink, it never truncates output. Up to ``rows_in_one_place`` rows are
    collected and printed in order on the driver. Larger DataFrames are printed per partition, to
    stderr in local mode or to the executor logs on a cluster.
    """

    def __init__(self, rows_in_one_place: int = 1000):
        self._rows_in_one_place = rows_in_one_place

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        if batch_id is not None:
            print(f"--- batch {batch_id} ---")
        print(*rows.columns, sep="\t")
        with cached(rows):
            if self._rows_in_one_place and rows.count() <= self._rows_in_one_place:
                _print_rows(iter(rows.collect()))
            else:
                expose_package_to_workers(rows.sparkSession)
                rows.foreachPartition(_print_rows)

    upsert = append
    replace = append
