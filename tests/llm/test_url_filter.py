"""Test URL rules and compare the character models to reference Witten-Bell. URLs are synthetic."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    physical_plan,
    sample,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.rows import make_df, values
from tillstream.llm.markov import MarkovRatio
from tillstream.llm.url_filter import (
    SITE_RULES,
    UrlFilter,
    page_url_verdicts,
    create_rule_table,
)


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, int]]:
    """Return (url, label) pairs in which rejected hosts use a different syllable set."""
    hosts_by_label = [
        (0, words(seed, 3 * count // 4, "en")),
        (1, words(seed, count // 4, "de")),
    ]
    return [
        (f"https://{host}.example/{len(host)}", label)
        for label, hosts in hosts_by_label
        for host in hosts
    ]


def make_labelled_df(spark, rows: list[tuple], text_col: str):
    examples_df = make_df(spark, rows, f"{text_col} string, label bigint")
    return examples_df.withColumn("rejected", col("label") == 1)


def reference_log_likelihood_ratio(
    string: str, examples: list[tuple], order: int, min_context: int
) -> float:
    def extract_contexts(text: str) -> list[tuple[list[str], str]]:
        padded = f"^{text}$"
        return [
            (
                [padded[end - size : end] for size in range(min(order, end) + 1)],
                padded[end],
            )
            for end in range(1, len(padded))
        ]

    models = [defaultdict(Counter), defaultdict(Counter)]
    for example, label in examples:
        for contexts, character in extract_contexts(example):
            for context in contexts:
                models[label][context][character] += 1
    log_ratio = 0.0
    for contexts, character in extract_contexts(string):
        for sign, model in zip((-1, 1), models):
            prob = 1 / 256
            for context in contexts:
                counts = model[context]
                if counts and sum(m[context].total() for m in models) >= min_context:
                    prob = (counts[character] + len(counts) * prob) / (
                        counts.total() + len(counts)
                    )
            log_ratio += sign * math.log(prob)
    return log_ratio / (len(string) + 1)


def test_weight_table_matches_reference_log_likelihood_ratio(spark):
    examples = generate_labelled_urls(1, 60)
    strings = sorted(
        {url for url, _ in generate_labelled_urls(2, 20)} | {"", "茶😀", examples[0][0]}
    )
    model = MarkovRatio.fit(
        make_labelled_df(spark, examples, "string"), order=3, min_context=4
    )
    strings_df = make_df(spark, enumerate(strings), "n bigint, string string")
    expected = [
        reference_log_likelihood_ratio(string, examples, 3, 4) for string in strings
    ]
    actual = [ratio for _, ratio in values(model.log_ratios(strings_df))]
    assert actual == pytest.approx(expected, abs=1e-7)


def test_classifies_unseen_urls_with_calibrated_probabilities(spark):
    examples = [*generate_labelled_urls(1, 1000), (None, 1), ("x", None)]
    url_filter = UrlFilter.fit(make_labelled_df(spark, examples, "url"))
    pages_df = with_conflicting_columns(
        make_labelled_df(spark, generate_labelled_urls(2, 400), "url"),
        "host verdict url_key gram",
    )
    verdicts_df = url_filter.judge(pages_df, create_rule_table(spark, []))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", physical_plan(verdicts_df)
    )
    rows = verdicts_df.collect()
    assert len(rows) == 400 and {(row.rule, row.url_key) for row in rows} == {
        (None, "clash")
    }
    assert np.mean([(row.verdict == "block") == row.rejected for row in rows]) >= 0.98
    assert np.mean([row.block_probability for row in rows]) == pytest.approx(
        0.25, abs=0.02
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    long_host = "a." * 20_000 + "net"
    expected = {
        "http://WWW.Example.NET/en/É?x=/#y": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "http://example.net": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://É.org#/fr/": ("É.org", "", None),
        "://org/fr/://net/": ("org", "/fr/://net/", "org/fr/"),
        "a\n://example.com/de/\n": ("example.com", "/de/\n", "example.com/de/"),
        f"ftp://{long_host}/": (long_host, "/", "net/"),
        "example.net/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    verdicts_df = page_url_verdicts(
        spark, write_corpus(tmp_path, pages=[*enumerate(expected)] * 2)
    )
    rows = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:4] for row in rows[::2]] == [*expected.values()] and rows[
        ::2
    ] == rows[1::2]
    verdicts_by_rule = {host + path: {verdict} for host, path, verdict in SITE_RULES}
    assert all(
        row[4] in verdicts_by_rule.get(row[3], {"allow", "block"}) for row in rows
    )


def test_blocks_sample_spam_hosts_when_no_rule_matches(spark, large_dir):
    rows = page_url_verdicts(spark, large_dir).collect()
    assert len(rows) == len(sample(large_dir, "pages", "page_id"))
    # In the sample data, spam sites are those with a hyphen in the hostname.
    is_correct = [
        (row.verdict == "block") == ("-" in row.host)
        for row in rows
        if row.rule is None
    ]
    assert np.mean(is_correct) >= 0.98


def test_empty_corpus_returns_no_verdicts(spark, tmp_path):
    assert values(page_url_verdicts(spark, write_corpus(tmp_path))) == []
