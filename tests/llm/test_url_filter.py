"""Test URL rule matching and the held-out accuracy of the boosted tree classifier. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, log

from corater.llm import queries
from corater.llm.boosting import BoostedTrees
from corater.llm.tables import read_table, get_table_path
from corater.llm.url_filter import UrlClassifier, entropy, filter_urls
from corater.llm.url_labels import (
    BLOCKLIST_KEYWORDS,
    evaluate_on_held_out_hosts,
    label_urls,
)
from tests.llm.support import SYLLABLES, read_rows, with_conflicting_columns
from tests.support import assert_rows_equal

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
}
LABELLED_URL_SCHEMA = "page_id bigint, url string, blocked boolean"


def make_labelled_urls(n_rows: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(SYLLABLES["en"], k=rng.randint(2, 4)))

    def make_row(page_id: int) -> tuple:
        host = random_word()
        suffix = rng.choice(["example", "test"])
        query = rng.choice(["", "?page=2"])
        variant = rng.randrange(8)
        host = f"{rng.getrandbits(64):x}" if variant == 0 else host
        suffix = "invalid" if variant == 1 else suffix
        query = (
            "?" + "&".join(f"{random_word()}=1" for _ in range(rng.randint(4, 7)))
            if variant == 2
            else query
        )
        return (
            page_id,
            f"https://{host}.{suffix}/{random_word()}/{rng.randrange(999)}{query}",
            variant < 3,
        )

    return [make_row(n) for n in range(n_rows)]


@pytest.fixture(scope="module")
def classifier(spark):
    noisy_rows = [
        (n, url, blocked != (n % 25 == 0))
        for n, url, blocked in make_labelled_urls(1500, 0)
    ]
    return UrlClassifier.fit(
        spark.createDataFrame(
            [*noisy_rows, (0, None, False), (0, "x", None)], LABELLED_URL_SCHEMA
        ),
        n_trees=4,
    )


def test_classifies_held_out_urls_without_python_udfs(spark, classifier, capsys):
    held_out_df = spark.createDataFrame(make_labelled_urls(500, 1), LABELLED_URL_SCHEMA)
    verdicts_df = filter_urls(held_out_df, {}, classifier)
    assert (
        verdicts_df.join(held_out_df, "page_id")
        .where("(verdict = 'block') = blocked")
        .count()
        >= 490
    )
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_longest_matching_rule_takes_precedence(spark, classifier):
    long_path = "/" + "a" * 200_000
    cases = [
        (
            "https://WWW.Example.COM/en/A?x=/es/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        (
            "http://awww.example.com/en/1",
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com?next=/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("x://net/es/\ny://com/", "net", "/es/\ny://com/", "net/es/"),
        ("http://É.example.net/es#/", "É.example.net", "/es", None),
        (f"http://example.org{long_path}", "example.org", long_path, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        *[(None, "", "", None)] * 2,
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(None, case[0], None) for case in cases], LABELLED_URL_SCHEMA
        )
    )
    verdicts = filter_urls(pages, RULES, classifier).collect()
    assert_rows_equal(
        [(row.host, row.path, row.rule) for row in verdicts],
        [case[1:] for case in cases],
    )
    assert all(
        row.verdict
        == RULES.get(row.rule, ["allow", "block"][row.block_probability > 0.5])
        for row in verdicts
    )


def test_sample_pages_use_rules_then_fall_back_to_classifier_trained_on_reviews(
    spark, medium_dir, tmp_path
):
    pages = read_table(spark, medium_dir, "pages")
    pages.write.parquet(get_table_path(str(tmp_path), "pages"))
    reviews_df = pages.where("url LIKE '%.org/%' AND page_id % 5 > 0").select(
        "url", lit(True).alias("blocked")
    )
    reviews_df.write.parquet(get_table_path(str(tmp_path), "url_labels"))

    expected = []
    for page in read_rows(medium_dir, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_suffixes = [
            ".".join(host.split(".")[i:]) for i in range(host.count(".") + 1)
        ]
        matching_rules = (
            rule
            for rule in queries.URL_RULES
            for suffix in host_suffixes
            if (suffix + path).startswith(rule)
        )
        expected.append(
            (page["page_id"], host, path, max(matching_rules, key=len, default=None))
        )
    for data_dir, block_pattern in (
        (medium_dir, BLOCKLIST_KEYWORDS),
        (str(tmp_path), rf"{BLOCKLIST_KEYWORDS}|\.org$"),
    ):
        verdicts = queries.url_verdicts(spark, data_dir).collect()
        assert_rows_equal([row[:4] for row in verdicts], expected)
        assert all(
            row.verdict == queries.URL_RULES[row.rule] for row in verdicts if row.rule
        )
        confusion_matrix = Counter(
            (bool(re.search(block_pattern, row.host)), row.verdict)
            for row in verdicts
            if not row.rule
        )
        assert confusion_matrix[True, "block"] > 9 * confusion_matrix[True, "allow"]
        assert confusion_matrix[False, "allow"] > 9 * confusion_matrix[False, "block"]


def test_label_precedence_is_review_then_rule_then_host_name(spark):
    expected = [
        ("http://example.com/", True, "review"),
        *[("http://casino.example.com/", False, "rule")] * 2,
        ("http://example.net/es/", True, "rule"),
        ("http://casino.example.org/", True, "host_name"),
        ("http://alphabet.example.org/", False, "host_name"),
        (None, False, "host_name"),
    ]
    urls = with_conflicting_columns(
        spark.createDataFrame(
            [(0, row[0], None) for row in expected], LABELLED_URL_SCHEMA
        )
    )
    reviews = [
        (expected[0][0], True),
        (expected[0][0], False),
        (expected[3][0], None),
        (None, True),
        ("x://y", False),
    ]
    labelled_df = label_urls(
        urls, RULES, spark.createDataFrame(reviews, "url string, blocked boolean")
    )
    assert_rows_equal(labelled_df, [*expected, ("x://y", False, "review")])


def test_classifier_generalises_to_held_out_hosts(spark):
    metrics = evaluate_on_held_out_hosts(
        spark.createDataFrame(make_labelled_urls(1500, 3), LABELLED_URL_SCHEMA),
        n_trees=4,
    ).first()
    assert (
        400 < metrics.n < 600
        and min(metrics.accuracy, metrics.precision, metrics.recall) >= 0.97
    )


def test_classifier_without_labels_allows_all_urls(spark):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    untrained_classifier = UrlClassifier.fit(empty_df)
    assert filter_urls(empty_df, RULES, untrained_classifier).isEmpty()
    verdicts_df = filter_urls(
        spark.createDataFrame(make_labelled_urls(20, 2), LABELLED_URL_SCHEMA),
        RULES,
        untrained_classifier,
    )
    assert_rows_equal(verdicts_df.select("verdict").distinct(), [("allow",)])
    with pytest.raises(ValueError, match="deny"):
        filter_urls(empty_df, {"com/": "deny"}, untrained_classifier)


def test_log_loss_decreases_with_each_boosting_round(spark):
    train_df = (
        spark.range(400)
        .selectExpr("int(id % 20) a", "int(id div 20) b")
        .withColumn("y", expr("a + b > 19"))
    )
    model = BoostedTrees.fit(train_df, ["a", "b"], "y", n_trees=6, max_depth=1)
    staged_models = (BoostedTrees(model.start, model.trees[:n]) for n in range(7))
    errors = (
        F.abs(col("y").cast("int") - staged_model.probability())
        for staged_model in staged_models
    )
    losses = list(train_df.agg(*(avg(-log(1 - error)) for error in errors)).first())
    assert losses == sorted(losses, reverse=True) and losses[-1] < 0.5 * losses[0]


def test_entropy(spark):
    texts = ["", "aaaa", "abab", "a.b*c", "é😀😀"]
    expected = [
        (
            t,
            float(
                -sum(n / len(t) * math.log2(n / len(t)) for n in Counter(t).values())
            ),
        )
        for t in texts
    ]
    assert_rows_equal(
        spark.createDataFrame(texts, "string").select("value", entropy(col("value"))),
        expected,
    )
