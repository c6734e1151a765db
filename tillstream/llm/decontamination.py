"""Detect benchmark items in documents, including variants with different numbers, names or units.

Items and documents are converted to templates, and their token windows are joined on a hash key. An
item's matches at the same offset in a document form an alignment. An alignment is a leak if it is
long enough and its slot bindings are consistent: the item's names, numbers and units map one-to-one
to the document's. Only DataFrame functions are used.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    format_string,
    get,
    isnotnull,
    least,
    lit,
    lower,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.corpus import read_corpus, sanitize_text
from tillstream.llm.templates import Placeholder, is_literal, with_template
from tillstream.operators.lookups import broadcast_if_small, materialize_lookup
from tillstream.session import materialize

_SLOT_KINDS = [Placeholder.NUMBER.value, Placeholder.NAME.value, Placeholder.UNIT.value]


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for detecting benchmark leaks.

    Attributes:
        window: Number of tokens per window. A shorter item forms a single window.
        min_overlap: Minimum tokens an alignment must cover, unless it covers the whole item.
        min_consistency: Minimum fraction of an alignment's slot bindings that are one-to-one.
        min_literals: Minimum literal words for a window to match by template. Windows with fewer
            are too generic, so their slot values must match as well.
        min_item: Minimum item length in tokens. Shorter items are indistinguishable from ordinary
            text and never match.
    """

    window: int = 8
    min_overlap: int = 13
    min_consistency: float = 0.8
    min_literals: int = 3
    min_item: int = 5


def _build_token_windows(templates: DataFrame, rules: MatchRules) -> DataFrame:
    """Explode into ``width``-token windows with ``place``, ``key``, ``words`` and ``template``."""
    width, start = col("width"), col("place")
    last_start = array_size("template") - width + 1
    literal_flags = (
        when((width > i) & is_literal(get("template", start + (i - 1))), 1).otherwise(0)
        for i in range(rules.window)
    )
    words = F.slice("words", start, width)
    template = F.slice("template", start, width)
    has_enough_literals = reduce(operator.add, literal_flags) >= rules.min_literals
    join_key = when(has_enough_literals, xxhash64(template)).otherwise(xxhash64(words))
    windows = templates.withColumn(
        "place", explode(when(last_start > 0, sequence(lit(1), last_start)))
    )
    return windows.withColumns({"key": join_key, "words": words, "template": template})


def _build_benchmark_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Index each distinct item in its original and lowercase forms; the latter has no names."""
    variants = array_distinct(array("text", lower("text")))
    items = (
        benchmark.groupBy(sanitize_text().alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", explode(variants).alias("text"))
        .withColumn("form", xxhash64("text"))
    )
    templates = (
        materialize(with_template(items))
        .withColumn("item_tokens", array_size("template"))
        .filter(col("item_tokens") >= rules.min_item)
        .withColumn("width", least("item_tokens", lit(rules.window)))
    )
    renames = {
        "place": "item_place",
        "words": "item_words",
        "template": "item_template",
    }
    return materialize(
        _build_token_windows(templates, rules).withColumnsRenamed(renames)
    )


def _count_distinct_values(bindings: Column, field: str) -> Column:
    values = transform(
        bindings, lambda slot: struct(slot["item_template"], slot[field])
    )
    return array_size(array_distinct(values))


def _is_changed(slot: Column) -> Column:
    """Check whether a slot's value in the document differs from the benchmark item's.

    Uses containment because a name at the item's boundary may absorb adjacent document words.
    """
    doc_value, item_value = (
        format_string(" %s ", slot[field]) for field in ("words", "item_words")
    )
    return ~doc_value.contains(item_value)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Find every occurrence of a benchmark item (``item_id``, ``text``) in the documents.

    Each row has ``doc_id``, ``item_id``, ``first_token`` (1-based), ``matched_tokens``,
    ``coverage`` (the fraction of the item matched), slot ``consistency``, and ``reparameterised``
    (whether any slot value differs from the item's).

    Texts are searched in full. Null and empty texts on either side never match. Duplicate rows
    count once, and identical items use their smallest id. Documents are scanned once, and only the
    matches are shuffled as long as the benchmark windows fit within the broadcast threshold.
    """
    item_windows = _build_benchmark_windows(benchmark, rules)
    widths = sorted(item_windows.agg(collect_set("width")).first()[0]) or [rules.window]
    templates = with_template(docs.select("doc_id", sanitize_text().alias("text")))
    doc_windows = _build_token_windows(
        templates.withColumn("width", explode(lit(widths))), rules
    )
    matches = doc_windows.drop("width", "template").join(
        broadcast_if_small(item_windows), "key"
    )

    positions = sequence("item_place", col("item_place") + col("width") - 1)
    aligned_tokens = arrays_zip("item_template", "item_words", "words")
    slots = F.filter(
        aligned_tokens, lambda token: token["item_template"].isin(_SLOT_KINDS)
    )
    offset = (col("place") - col("item_place")).alias("shift")
    alignments = matches.groupBy(
        "doc_id", "item_id", "form", "item_tokens", offset
    ).agg(
        F.min("place").alias("first_token"),
        array_size(array_distinct(flatten(collect_set(positions)))).alias(
            "matched_tokens"
        ),
        array_distinct(flatten(collect_set(slots))).alias("bindings"),
    )

    bindings = col("bindings")
    num_one_to_one = least(
        *(_count_distinct_values(bindings, field) for field in ("item_words", "words"))
    )
    consistency = coalesce(try_divide(num_one_to_one, array_size(bindings)), lit(1.0))
    has_min_overlap = col("matched_tokens") >= least(
        "item_tokens", lit(rules.min_overlap)
    )
    return alignments.filter(
        has_min_overlap & (consistency >= rules.min_consistency)
    ).select(
        "doc_id",
        "item_id",
        "first_token",
        "matched_tokens",
        (col("matched_tokens") / col("item_tokens")).alias("coverage"),
        consistency.alias("consistency"),
        exists(bindings, _is_changed).alias("reparameterised"),
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's ``doc_id`` with a ``contaminated`` flag and the number of matched items.

    ``item_id``, ``coverage`` and ``reparameterised`` describe the best match, ranked by highest
    coverage, then unchanged copies first, then smallest id. They are null for clean documents. Rows
    with a null id are treated as clean.
    """
    coverage_gap = (1 - col("coverage")).alias("shortfall")
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        count_distinct("item_id").alias("n_items"),
        F.min(struct(coverage_gap, "reparameterised", "item_id", "coverage")).alias(
            "best"
        ),
    )
    return (
        docs.select("doc_id")
        .join(leak_summary, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_ids = find_leaks(docs, benchmark, rules).select("doc_id").distinct()
    return docs.join(materialize_lookup(contaminated_ids), "doc_id", "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)
