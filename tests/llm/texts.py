"""Helpers for building small test corpora. All words, documents and addresses are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstream.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ing".split(),
    "de": "sch ung keit ü ver ge lich ß ein zu".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "\n",
    "!?",
    "\0",
    "茶酒 😀 é",
    "x" * 50_000,
    "so long " * 40_000,
]


def _to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with schema ``SCHEMAS[name]``. Omitted trailing columns are null."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "documents", enumerate(texts))


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns(dict.fromkeys(column_names.split(), lit("clash")))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def sample(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, name))
    return sorted(zip(*(arrow_table[column].to_pylist() for column in columns)))


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(seed: int, count: int = 60, lang: str = "en") -> str:
    return " ".join(words(seed, count, lang))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
