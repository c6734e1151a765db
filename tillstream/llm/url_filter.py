"""Filter URLs with allow/block rules, falling back to a character-level model if none matches.

Only DataFrame functions are used. Each distinct URL is classified once, and no step is keyed by
host, so a site that dominates the crawl doesn't cause data skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    sha2,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillstream.llm.corpus import read_corpus, sanitize_text
from tillstream.llm.markov import MarkovRatio
from tillstream.operators.lookups import broadcast_if_small
from tillstream.session import materialize

ALLOW, BLOCK = "allow", "block"
# Crawl-specific rules as (host, path prefix, verdict).
SITE_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
# Hostname keywords that indicate gambling, pharmacy, adult, loan, piracy and advertising sites.
SPAM_HOST_WORDS = """
    bet bets betting casino gambling jackpot lottery poker slots cialis pills viagra adult escort
    porn sex xxx loans payday crack replica torrent warez ads adserver spam tracker
""".split()

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CALIBRATION_FOLDS = 5
_CALIBRATION_RIDGE = 0.1
_MAX_NEWTON_ITERATIONS = 30


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        regexp_extract(url, "://([^/?#]*)", 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def url_path(url: Column) -> Column:
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _url_key() -> Column:
    return unhex(sha2(sanitize_text("url"), 256))


def _model_input() -> Column:
    return lower(sanitize_text("url")).alias("string")


def create_rule_table(
    spark: SparkSession, rules: list[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of ``host``, ``path`` and ``verdict`` from a short list of rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.tvf.inline(
        rule_array.cast("array<struct<host string, path string, verdict string>>")
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url_key``, ``rule`` and ``verdict`` for each distinct URL that matches a rule.

    A rule matches by path prefix on its host and all subdomains. The longest rule takes precedence,
    with ties broken by the longer host, then block over allow. Rules are joined on host, so this
    scales to millions of rules.
    """
    rules = materialize(rules.select("host", "path", "verdict").dropna())
    max_domain_depth = (
        rules.agg(F.max(array_size(split("host", r"\.")))).first()[0] or 1
    )
    host = url_host(sanitize_text("url"))
    domains = array(
        *(substring_index(host, ".", -n) for n in range(1, max_domain_depth + 1))
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule), length("host"), col("verdict"), rule.alias("rule")
    )
    return (
        pages.select(
            _url_key().alias("url_key"),
            url_path(sanitize_text("url")).alias("url_path"),
            explode(array_distinct(domains)).alias("host"),
        )
        .join(broadcast_if_small(rules), "host")
        .filter(startswith("url_path", "path"))
        .groupBy("url_key")
        .agg(F.max(precedence).alias("best"))
        .select("url_key", "best.rule", "best.verdict")
    )


def _probability(slope: float, offset: float) -> Column:
    return 1 / (1 + exp(-(col("log_ratio") * slope + offset)))


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit the slope and offset that predict ``rejected`` from ``log_ratio`` (Platt scaling).

    Runs Newton's method on a histogram of the ratios. Empty input returns slope 1 and offset 0.
    """
    bins = materialize(
        scored.groupBy(F.round("log_ratio", 2).alias("log_ratio")).agg(
            count("*").alias("urls"), count_if("rejected").alias("rejected")
        )
    )
    ratio = col("log_ratio")
    slope = 1.0
    offset = 0.0
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probability = _probability(slope, offset)
        error = probability * col("urls") - col("rejected")
        variance = probability * (1 - probability) * col("urls")
        terms = (
            error * ratio,
            error,
            variance * ratio * ratio,
            variance * ratio,
            variance,
        )
        slope_grad, offset_grad, h_xx, h_xy, h_yy = bins.agg(
            *(zeroifnull(F.sum(t)) for t in terms)
        ).first()
        slope_grad += _CALIBRATION_RIDGE * (slope - 1)
        offset_grad += _CALIBRATION_RIDGE * offset
        h_xx = h_xx + _CALIBRATION_RIDGE
        h_yy = h_yy + _CALIBRATION_RIDGE
        slope_step = (h_yy * slope_grad - h_xy * offset_grad) / (
            h_xx * h_yy - h_xy * h_xy
        )
        offset_step = (h_xx * offset_grad - h_xy * slope_grad) / (
            h_xx * h_yy - h_xy * h_xy
        )
        step_size = max(abs(slope_step), abs(offset_step))
        damping = max(1, step_size / (1 + abs(slope)))
        slope = slope - slope_step / damping
        offset = offset - offset_step / damping
        if step_size < 0.01:
            break
    return slope, offset


@dataclass(frozen=True)
class UrlFilter:
    """Character-level models of accepted and rejected URLs, with a calibrated likelihood ratio."""

    ratio: MarkovRatio
    slope: float
    offset: float

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4) -> UrlFilter:
        """Train on all distinct ``(url, rejected)`` rows, dropping those with nulls.

        80% of the rows are used to fit the models, and the rest to calibrate the ratio.
        """
        deduplicated = materialize(
            examples.dropna(subset=["url", "rejected"])
            .select(_url_key().alias("url_key"), _model_input(), "rejected")
            .distinct()
        )
        is_calibration = pmod(xxhash64("string"), lit(_CALIBRATION_FOLDS)) == 0
        ratio = MarkovRatio.fit(deduplicated.filter(~is_calibration), order)
        return cls(
            ratio, *_calibrate(ratio.log_ratios(deduplicated.filter(is_calibration)))
        )

    def judge(
        self, pages: DataFrame, rules: DataFrame, threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

        A matching rule sets the verdict. Otherwise the URL is blocked if its probability exceeds
        ``threshold``. A null URL is treated as empty, and a URL without ``://`` has an empty host
        and path. URLs are not truncated, and duplicate rows get the same verdict.
        """
        urls = pages.select(_url_key().alias("url_key"), _model_input()).distinct()
        probability = _probability(self.slope, self.offset)
        model_verdict = when(probability > threshold, BLOCK).otherwise(ALLOW)
        verdicts = materialize(
            self.ratio.log_ratios(urls)
            .join(apply_rules(pages, rules), "url_key", "left")
            .withColumn("block_probability", probability)
            .withColumn("verdict", coalesce("verdict", model_verdict))
        )
        url = sanitize_text("url")
        return (
            pages.drop(*verdicts.drop("url_key").columns)
            .withColumns({"host": url_host(url), "path": url_path(url)})
            .join(verdicts, _url_key() == verdicts["url_key"])
            .drop(verdicts["url_key"])
        )


def assign_weak_labels(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Derive each URL's ``rejected`` label from its rule, falling back to spam host keywords."""
    host_words = split(url_host(col("url")), "[^a-z]+")
    is_spam = arrays_overlap(host_words, lit(SPAM_HOST_WORDS))
    return (
        pages.select("url", _url_key().alias("url_key"))
        .join(apply_rules(pages, rules), "url_key", "left")
        .select("url", coalesce(col("verdict") == BLOCK, is_spam).alias("rejected"))
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``SITE_RULES``, falling back to models trained on the crawl."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    rules = create_rule_table(spark, SITE_RULES)
    verdicts = UrlFilter.fit(assign_weak_labels(pages, rules)).judge(pages, rules)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )
