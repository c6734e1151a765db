import json

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import make_df, values
from tillstream.jobs.publish import publish_files
from tillstream.session import session_settings
from tillstream.sources.catalog import NamedQueries
from tillstream.sources.tables import MESSAGE_SCHEMA, POSITION_KEYS
from tillstream.sources.text import read_numbered_lines
from tillstream.sources.topics import FolderTopic, from_kafka_records, open_topic

STARTS_SCHEMA = "topic string, partition_id bigint, until_offset bigint"


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"第{n}行" * (n % 4) for n in range(500)]
    (tmp_path / "lines.txt").write_text("\n".join(lines), encoding="utf-8")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path / "lines.txt"))
    assert values(numbered_df) == list(enumerate(lines, start=1))


def test_publish_files_preserves_payloads_and_assigns_unique_positions(spark, tmp_path):
    payloads = ["", " ", "same", "same", "茶酒 😀", "x" * 100_000]
    (tmp_path / "orders.log").write_text("\n".join(payloads) + "\n", encoding="utf-8")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for _ in range(2):
        publish_files(spark, str(tmp_path / "orders.log"), "order-log", topic)
    expected = [("order-log", None, payload) for payload in sorted(payloads * 2)]
    assert values(topic.read(), "topic", "msg_key", "payload") == expected
    assert len(set(values(topic.read(), *POSITION_KEYS))) == len(expected)


def test_kafka_url_subscribes_from_earliest_offset(spark):
    topic = open_topic(
        spark, "kafka://a.invalid:9092,b.invalid:9092/x-log,y-log?minPartitions=64"
    )
    assert topic.read_options(batch_cap=300, starts=None) == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "subscribe": "x-log,y-log",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "300",
        "minPartitions": "64",
    }


def test_saved_offsets_map_to_kafka_partition_assignment(spark):
    offsets_df = make_df(
        spark, [("a-b-c", 2, 2**33), ("a-b-c", 0, 5), ("other", 0, 1)], STARTS_SCHEMA
    )
    options = open_topic(spark, "kafka://a.invalid:9092/a-b-c").read_options(
        None, offsets_df
    )
    assert "subscribe" not in options
    assert json.loads(options["assign"]) == {"a-b-c": [0, 2]}
    assert json.loads(options["startingOffsets"]) == {"a-b-c": {"0": 5, "2": 2**33}}


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_df = spark.range(1).select(
        lit(None).cast("binary").alias("key"),
        lit("茶".encode()).alias("value"),
        lit("x-log").alias("topic"),
        lit(3).alias("partition"),
        col("id").alias("offset"),
        lit("2024-03-01 12:00:00").cast("timestamp").alias("timestamp"),
    )
    messages_df = from_kafka_records(kafka_df)
    assert messages_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert values(messages_df, *POSITION_KEYS, "msg_key", "payload") == [
        ("x-log", 3, 0, None, "茶")
    ]


def test_named_queries_bind_parameters_and_reject_unknown_names(spark):
    queries = NamedQueries(
        '[echo]\nsql = "SELECT :word"\nparameters = { word = "default" }'
    )
    assert values(queries.run(spark, "echo")) == [("default",)]
    assert values(queries.run(spark, "echo", {"word": "'; --"})) == [("'; --",)]
    with pytest.raises(KeyError, match="no query named 'other'; there are: echo"):
        queries.run(spark, "other")
