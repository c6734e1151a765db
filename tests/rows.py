"""Helpers for building small test inputs. Phone numbers, addresses and messages are synthetic."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.tables import LINE_SCHEMA, MESSAGE_SCHEMA, SCHEMAS, table_path

NOON = datetime.datetime(2024, 3, 1, 12)
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def after_noon(**duration: float) -> datetime.datetime:
    return NOON + datetime.timedelta(**duration)


def recharge(
    request="2024030112", fee="30", result="0000", code="100", **others
) -> str:
    fields = {
        "serviceName": "reChargeNotifyReq",
        "bussinessRst": result,
        "chargefee": fee,
        "provinceCode": code,
        "requestId": request,
    }
    return json.dumps(fields | others)


def submission(request: str) -> str:
    return recharge(request, serviceName="reChargeSubmitReq")


def topup(money="10", phone="110", date="2024-03-01 12:00:00") -> str:
    return json.dumps({"phoneNum": phone, "money": money, "date": date})


def sale(amount=10, at=NOON, ip="0.0.0.10", category="books", product="atlas") -> str:
    return f"{at:%Y%m%d%H%M%S} {ip} {category} {product} {amount}"


def range_line(low, high, province) -> str:
    return f"-|-|{low}|{high}|-|-|{province}"


def message(payload, offset, at=NOON, partition=0, topic="test-log") -> tuple:
    return (topic, partition, offset, at, None, payload)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    ]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def messages(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Create a DataFrame of messages at offsets 0, 1, ... in a single topic partition."""
    return make_df(
        spark, (message(text, n) for n, text in enumerate(payloads)), MESSAGE_SCHEMA
    )


def lines(spark: SparkSession, *texts: str) -> DataFrame:
    return make_df(spark, enumerate(texts, start=1), LINE_SCHEMA)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
