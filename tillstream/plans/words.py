"""Tokenization and word counts for lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tillstream.functions.text import tokens
from tillstream.sources.tables import read_table


def words(lines: DataFrame) -> DataFrame:
    """Split ``line`` on spaces into one ``value`` per token, preserving case and punctuation."""
    return lines.select(explode(tokens(col("line"))).alias("value"))


def count_words(lines: DataFrame) -> DataFrame:
    return words(lines).groupBy("value").count()


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the ``text_lines`` table."""
    return count_words(read_table(spark, data_dir, "text_lines"))
