"""Topic health reports: partition progress, consumer lag, lost messages and schema drift.

Topic partitions can be heavily skewed, so no partition is sorted or counted in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
)

from tillstream.operators.json import explode_shape_fields, with_json_shape
from tillstream.operators.lookups import fits_broadcast, materialize_lookup
from tillstream.operators.running import with_running
from tillstream.session import materialize
from tillstream.sources.tables import (
    PARTITION_KEYS,
    POSITION_KEYS,
    read_feeds,
    read_table,
)
from tillstream.sources.topics import filter_from_offsets

_WORD_BITS = 6
_WORD_SIZE = 2**_WORD_BITS
_BLOCK_BITS = 16


def _bitmap_word_index() -> Column:
    """Return the offset's bitmap word index; a word's 64 offsets fit in one ``_offset_bitmask``."""
    return shiftright("msg_offset", _WORD_BITS).alias("word")


def _offset_bitmask() -> Column:
    """Aggregate a word's offsets into a bitmask, deduplicating them and shuffling 1 row per 64."""
    bit_index = pmod("msg_offset", _WORD_SIZE).cast("int")
    return bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return each group's latest commit per partition, by timestamp since offsets can rewind."""
    latest = F.max(struct("saved_at", "until_offset")).alias("latest")
    return (
        commits.groupBy("group_name", *PARTITION_KEYS)
        .agg(latest)
        .select("group_name", *PARTITION_KEYS, "latest.until_offset", "latest.saved_at")
    )


def compute_partition_progress(messages: DataFrame) -> DataFrame:
    """Return each partition's first and next offsets, distinct message count and delivery count."""
    word_stats = messages.groupBy("feed", *PARTITION_KEYS, _bitmap_word_index()).agg(
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
        bit_count(_offset_bitmask()).alias("messages"),
        count("*").alias("deliveries"),
    )
    return word_stats.groupBy("feed", *PARTITION_KEYS).agg(
        F.min("lowest").alias("first_offset"),
        (F.max("highest") + 1).alias("until_offset"),
        F.sum("messages").alias("messages"),
        F.sum("deliveries").alias("deliveries"),
    )


def _summarize_offset_ranges(
    messages: DataFrame, latest_commits: DataFrame
) -> DataFrame:
    """Aggregate each partition into offset ranges that never cross a committed offset.

    Each block is one range, except that the few blocks containing committed offsets are split at
    those offsets.
    """
    block = shiftright("until_offset", _BLOCK_BITS).alias("block")
    split_points = latest_commits.groupBy(*PARTITION_KEYS, block).agg(
        collect_set("until_offset").alias("cuts")
    )
    last_split_point = array_max(
        F.filter("cuts", lambda offset: offset <= col("msg_offset"))
    )
    range_start = coalesce(last_split_point, shiftleft("block", _BLOCK_BITS))
    return (
        messages.withColumn("block", shiftright("msg_offset", _BLOCK_BITS))
        .join(materialize_lookup(split_points), [*PARTITION_KEYS, "block"], "left")
        .groupBy(*PARTITION_KEYS, range_start.alias("start"), _bitmap_word_index())
        .agg(
            bit_count(_offset_bitmask()).alias("messages"),
            F.max("msg_offset").alias("highest"),
            F.min("arrived_at").alias("oldest"),
        )
        .groupBy(*PARTITION_KEYS, "start")
        .agg(
            F.sum("messages").alias("messages"),
            F.max("highest").alias("highest"),
            F.min("oldest").alias("oldest"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return each group's lag in every partition of the topics it has ever committed offsets for.

    Messages are scanned once, regardless of the number of consumer groups.
    """
    latest_commits = materialize(get_latest_commits(commits).drop("saved_at"))
    offset_ranges = materialize(_summarize_offset_ranges(messages, latest_commits))
    unread_window = Window.partitionBy(*PARTITION_KEYS).orderBy(desc("start"))
    group_lag = (
        latest_commits.withColumnRenamed("until_offset", "start")
        .unionByName(offset_ranges, allowMissingColumns=True)
        .select(
            "group_name",
            *PARTITION_KEYS,
            col("start").alias("saved_offset"),
            coalesce(F.sum("messages").over(unread_window), lit(0)).alias("unread"),
            F.min("oldest").over(unread_window).alias("oldest_unread_at"),
        )
        .filter(isnotnull("group_name"))
    )
    partition_totals = offset_ranges.groupBy(*PARTITION_KEYS).agg(
        (F.max("highest") + 1).alias("end_offset"),
        F.sum("messages").alias("messages"),
        F.min("oldest").alias("oldest"),
    )
    has_no_commit = isnull("saved_offset")
    return (
        partition_totals.join(
            latest_commits.select("group_name", "topic").distinct(), "topic"
        )
        .join(group_lag, ["group_name", *PARTITION_KEYS], "full")
        .select(
            "group_name",
            *PARTITION_KEYS,
            "saved_offset",
            "end_offset",
            coalesce("unread", "messages").alias("unread"),
            when(has_no_commit, col("oldest"))
            .otherwise(col("oldest_unread_at"))
            .alias("oldest_unread_at"),
        )
    )


def _find_run_boundaries(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Return the start and end offsets of contiguous runs in each bitmap word, flagging starts."""
    mask = col("mask")
    start_bits = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    end_bits = mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1)))
    return (
        messages.groupBy(*keys, _bitmap_word_index())
        .agg(_offset_bitmask().alias("mask"))
        .withColumn("place", explode(sequence(lit(0), lit(_WORD_SIZE - 1))))
        .filter(getbit(start_bits.bitwiseOR(end_bits), "place") == 1)
        .select(
            *keys,
            (shiftleft("word", _WORD_BITS) + col("place")).alias("msg_offset"),
            (getbit(start_bits, "place") == 1).alias("is_first"),
        )
    )


def _with_arrival_time(
    offsets: DataFrame, messages: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join ``offsets`` to ``messages``, deduplicating the messages first if a shuffle is needed."""
    offsets = materialize(offsets)
    if fits_broadcast(offsets):
        return messages.join(broadcast(offsets), join_keys)
    first_arrivals = messages.groupBy(*join_keys).agg(
        F.min("arrived_at").alias("arrived_at")
    )
    return first_arrivals.join(offsets, join_keys)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each range of missing offsets, with the arrival times of the two adjacent messages.

    Gaps are detected from the offset bitmasks. A second scan fetches arrival times for only the
    adjacent offsets, so messages are never sorted, and are shuffled only if there are too many
    gaps to broadcast.
    """
    keys = ["feed", *PARTITION_KEYS]
    run_boundaries = with_running(
        _find_run_boundaries(messages, keys),
        keys,
        order=["msg_offset"],
        block=shiftright("msg_offset", _BLOCK_BITS),
        totals={"below": (F.max, col("msg_offset"))},
        include_own_row=False,
    )
    adjacent_offsets = run_boundaries.filter(
        "is_first AND below + 1 < msg_offset"
    ).select(
        *keys,
        (col("below") + 1).alias("first_missing"),
        (col("msg_offset") - 1).alias("last_missing"),
        explode(array("below", "msg_offset")).alias("msg_offset"),
    )
    return (
        _with_arrival_time(adjacent_offsets, messages, [*keys, "msg_offset"])
        .withColumn("missing", col("last_missing") - col("first_missing") + 1)
        .groupBy(*keys, "first_missing", "last_missing", "missing")
        .agg(
            min_by("arrived_at", "msg_offset").alias("before_at"),
            max_by("arrived_at", "msg_offset").alias("after_at"),
        )
    )


def profile_json_fields(messages: DataFrame) -> DataFrame:
    """Count JSON objects by feed, top-level key and value type, with first and last seen times."""
    shape_stats = (
        with_json_shape(messages, "payload")
        .groupBy("feed", "shape")
        .agg(
            count("*").alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    return (
        explode_shape_fields(shape_stats)
        .groupBy("feed", "field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def topic_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first and next offsets of every partition, as a starting point for later reads."""
    return compute_partition_progress(read_feeds(spark, data_dir))


def source_from_offsets(
    spark: SparkSession, data_dir: str, group: str = "audit"
) -> DataFrame:
    """Return a consumer group's unread messages from partitions where it has a committed offset."""
    commits = read_table(spark, data_dir, "saved_offsets").filter(
        col("group_name") == group
    )
    unread_messages = filter_from_offsets(
        read_feeds(spark, data_dir), get_latest_commits(commits)
    )
    return unread_messages.select("feed", *POSITION_KEYS, "msg_key", "payload")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lag per partition, including partitions it has never read."""
    return compute_consumer_lag(
        read_feeds(spark, data_dir), read_table(spark, data_dir, "saved_offsets")
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offset ranges per partition, which may indicate lost messages."""
    return find_offset_gaps(read_feeds(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types observed in payloads, with first and last seen times."""
    return profile_json_fields(read_feeds(spark, data_dir, ["recharge", "topup"]))
