import itertools
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32

from patchmine.llm.queries import URL_RULES
from patchmine.llm.url_examples import load_seed_examples
from patchmine.llm.urls import (
    HASH_BITS,
    UrlRule,
    filter_urls,
    train_url_model,
    url_host,
)
from patchmine.llm.words import chain
from tests.helpers import create_df, rows
from tests.llm.corpus import lowercase_ascii, generate_text, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string", enumerate(urls))
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(load_seed_examples(spark))


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://WWW.Example.com/en/a?x=/de/#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "ftp://example.net/fr/\nx://y": (
            "example.net",
            "/fr/\nx://y",
            "net/fr/",
            "block",
        ),
        "https://library.example.com?/en/": ("library.example.com", "", None, "allow"),
        "https://É.poker.example.org/": ("É.poker.example.org", "/", None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = rows(filter_urls(pages(spark, cases), URL_RULES, model).drop("score"))
    assert [row[1:] for row in results] == list(cases.values())


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/ab")]
    assert (
        rows(
            filter_urls(pages(spark, ["http://a.test/abc"] * 2), rules, model),
            "verdict",
        )
        == [("block",)] * 2
    )


def test_precision_and_recall_on_held_out_hosts(spark):
    examples_df = load_seed_examples(spark).withColumn(
        "fold", crc32(url_host("url")) % 5
    )
    confusion_matrix = Counter()
    for fold in range(5):
        held_out_df = examples_df.filter(col("fold") == fold).select(
            "url", col("blocked").alias("page_id")
        )
        result_df = filter_urls(
            held_out_df, [], train_url_model(examples_df.filter(col("fold") != fold))
        )
        confusion_matrix.update(rows(result_df, "page_id", "verdict"))
    true_positives = confusion_matrix[True, "block"]
    assert (
        true_positives / (true_positives + confusion_matrix[False, "block"]) > 0.85
        and true_positives / (true_positives + confusion_matrix[True, "allow"]) > 0.65
    )


def test_allows_hosts_dissimilar_to_training_examples(spark, model):
    unseen_df = pages(
        spark,
        [f"https://{generate_text(seed, 1)}.example.org/{seed}" for seed in range(200)],
    )
    assert (
        filter_urls(unseen_df, [], model).filter("verdict = 'allow'").count()
        >= 0.97 * 200
    )


def test_rules_and_scores_match_reference(spark, model):
    hosts = [
        "",
        "com",
        "A.example.COM",
        "www.example.com",
        "b.www.example.com",
        "casino_7.net",
        "internet",
        "é.test",
    ]
    url_parts = list(
        itertools.product(
            hosts,
            ["", "/", "/en/", "/en", "/es/1", "/fr/free-porn"],
            ["", "?/en/", "#/es/"],
        )
    )
    results = rows(
        filter_urls(
            pages(spark, ["x://" + "".join(parts) for parts in url_parts]),
            URL_RULES,
            model,
        )
    )
    for (host, path, _), (_, *actual, score) in zip(url_parts, results, strict=True):
        log_odds = model[-1]
        for field in (host, path[1:]):
            text = re.sub("[-_/]", ".", re.sub("[0-9]", "0", f".{field.lower()}."))
            for ngram in (
                text[pos : pos + length]
                for length in (3, 4, 5)
                for pos in range(len(text) - length + 1)
            ):
                (ngram_hash,) = reduce(chain, map(ord, ngram), np.ones(1, np.uint64))
                log_odds += (
                    model[int(ngram_hash) >> (64 - HASH_BITS)] / len(text) ** 0.5
                )
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)), rel=1e-4)

        host, model_verdict = lowercase_ascii(host), (
            None,
            "block" if score > 0.5 else "allow",
        )
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule_verdicts = [
            (rule.host + rule.path, rule.verdict) for rule in matching_rules
        ]
        assert actual == [
            host,
            path,
            *max(rule_verdicts, key=lambda rule: len(rule[0]), default=model_verdict),
        ]


def test_handles_untrained_model_empty_input_and_long_url(spark):
    untrained_model = train_url_model(
        create_df(
            spark,
            "url string, blocked boolean",
            [(None, True), ("http://a.test", None)],
        )
    )
    result_df = filter_urls(
        pages(spark, ["http://a.test/" + "é" * 500_000]), URL_RULES, untrained_model
    )
    assert rows(result_df, "verdict", "score") == [("allow", 0.5)]
    assert filter_urls(pages(spark, []), URL_RULES, untrained_model).count() == 0
