"""Helpers for reading corpus tables, assigning train/test folds and locating vocabularies."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from tillstream.session import new_scratch_path
from tillstream.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` as stored."""
    return spark.read.parquet(table_path(data_dir, table_name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    Unlike a checkpoint, this allows column pruning in downstream steps.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sanitize_text(col_name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
