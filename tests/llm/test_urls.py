"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import avg

from tests.llm.corpus import words
from tillmark.errors import DataError
from tillmark.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    filter_urls,
    train_url_model,
)
from tillmark.runtime import create_local_df

ALLOW_ALL_MODEL = UrlModel(weights=(0.0,), intercept=-5.0)


def labelled(spark, seed: int, count: int):
    templates = [
        ("{}casino.test/{}", True),
        ("{}.test/pills-{}", True),
        ("{}.test/{}", False),
        ("{}.test/a/{}", False),
    ]
    word_pairs = zip(words(seed, count), words(seed + 1, count))
    rows = [
        ("http://" + templates[i % 4][0].format(*pair), templates[i % 4][1])
        for i, pair in enumerate(word_pairs)
    ]
    return create_local_df(
        spark,
        [*rows, (None, True), ("http://unlabelled.test", None)],
        "url string, blocked boolean",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/en/"),
        UrlRule(ALLOW, "www.a.test", "/en/"),
    ]
    rules += [UrlRule(ALLOW, "tie"), UrlRule(BLOCK, "tie")]
    expected = {
        "HTTP://Blog.A.test/en/X?q=/1#f": ("blog.a.test", "/en/X", "a.test/en/", BLOCK),
        "https://www.a.test/en/": ("www.a.test", "/en/", "www.a.test/en/", ALLOW),
        "https://nota.test/en/": ("nota.test", "/en/", "test/", ALLOW),
        "https://a.test/EN/": ("a.test", "/EN/", "test/", ALLOW),
        "https://a.test?/en/": ("a.test", "", None, ALLOW),
        "x://É.test:80/a\nb://c": ("É.test:80", "/a\nb://c", None, ALLOW),
        "://tie/" + "🙂" * 100_000: ("tie", "/" + "🙂" * 100_000, "tie/", BLOCK),
        **dict.fromkeys(["a.test/en/", "", None], ("", "", None, ALLOW)),
    }
    pages_df = create_local_df(
        spark,
        [(url, "mine") for url in [*expected, *expected]],
        "url string, host string",
    )
    result_df = filter_urls(pages_df, ALLOW_ALL_MODEL, rules)
    assert result_df.columns == [
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    ]
    assert [row[1:5] for row in result_df.collect()] == [*expected.values()] * 2
    assert filter_urls(pages_df.limit(0), ALLOW_ALL_MODEL).collect() == []


def test_model_generalises_and_scoring_is_consistent_with_training(spark, capsys):
    train_df = labelled(spark, 1, 400)
    model = train_url_model(train_df)
    scored_train_df, scored_test_df = (
        filter_urls(df.dropna(), model) for df in (train_df, labelled(spark, 7, 200))
    )
    assert scored_test_df.where("blocked = (verdict = 'block')").count() >= 198
    # At the optimum the unpenalised intercept makes the mean probability equal the fraction of blocked rows.
    assert scored_train_df.agg(avg("block_probability")).first()[0] == pytest.approx(
        0.5, abs=0.002
    )
    scored_test_df.explain("formatted")
    assert not re.search("Python|Arrow|Exchange|UDF", capsys.readouterr().out)


@pytest.mark.parametrize("condition", ["blocked", "false"])
def test_training_requires_both_classes(spark, condition):
    with pytest.raises(DataError, match="blocked and allowed"):
        train_url_model(labelled(spark, 1, 8).where(condition))
