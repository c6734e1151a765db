"""Malformed record handling. Parsers set ``reject_reason`` instead of dropping records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from tillstream.sources.tables import POSITION_KEYS

REJECT_COLUMNS = [*POSITION_KEYS, "arrived_at", "reject_reason", "payload"]


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(isnull("reject_reason"))


def rejected(
    parsed_df: DataFrame, columns: Sequence[str] = REJECT_COLUMNS
) -> DataFrame:
    """Return rejected records with the columns needed to locate, debug and replay them."""
    return parsed_df.filter(isnotnull("reject_reason")).select(*columns)


def prune_columns(parsed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the remaining ``REJECT_COLUMNS``, nulling the latter in valid rows."""
    reject_details = [
        when(isnotnull("reject_reason"), col(name)).alias(name)
        for name in REJECT_COLUMNS
        if name not in columns
    ]
    return parsed_df.select(*columns, *reject_details)


def fail_on_rejects(parsed_df: DataFrame) -> DataFrame:
    """Add a check that fails the job on a rejected record, reporting its reason and position."""
    position_cols = [
        name
        for name in (*POSITION_KEYS, "file_name", "line_no")
        if name in parsed_df.columns
    ]
    message = concat_ws(" ", lit("rejected message:"), "reject_reason", *position_cols)
    return parsed_df.filter(
        when(isnull("reject_reason"), True).otherwise(raise_error(message))
    )
