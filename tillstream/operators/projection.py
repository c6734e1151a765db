"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however often it is referenced downstream.

    Catalyst's predicate pushdown inlines a ``withColumn`` expression into every filter that
    references it, which would parse the same payload repeatedly. A generator blocks this pushdown.
    """
    return df.withColumn(name, explode(array(expr)))
