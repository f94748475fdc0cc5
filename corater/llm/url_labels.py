"""Build training labels for the URL classifier and evaluate it on held-out hosts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from corater.llm.expressions import extract_host, extract_path
from corater.llm.url_filter import (
    UrlClassifier,
    is_blocked_by_rule,
    longest_matching_rule,
)
from corater.operators.skew import skew_safe_join

# Hostname keywords that indicate abuse. The trees never see these words, only character-level URL features.
BLOCKLIST_KEYWORDS = "ads|adult|bet|bets|casino|malware|phishing|pills|poker|porn|spam|track|tracker|viagra|warez|xxx"


def label_urls(
    urls_df: DataFrame, rules: Mapping[str, str], reviewed_df: DataFrame | None = None
) -> DataFrame:
    """Return ``url, blocked, basis`` for every row of ``urls_df`` and every other URL in ``reviewed_df(url, blocked)``.

    Label sources, in order of precedence: a ``review``, where any block wins; the verdict of the longest matching
    ``rule``; whether the ``host_name`` contains one of the ``BLOCKLIST_KEYWORDS``. A null URL is not blocked, reviews
    containing nulls are ignored, and duplicate rows are preserved.
    """
    df = urls_df.select("url", lit(None).cast("boolean").alias("review"))
    if reviewed_df is not None:
        reviews_df = (
            reviewed_df.select("url", "blocked")
            .dropna()
            .groupBy("url")
            .agg(bool_or("blocked").alias("review"))
        )
        unmatched_df = skew_safe_join(
            reviews_df, urls_df.select("url").distinct(), "url", "left_anti"
        )
        df = skew_safe_join(urls_df.select("url"), reviews_df, "url").union(
            unmatched_df
        )
    label_sources = {
        "review": col("review"),
        "rule": is_blocked_by_rule(longest_matching_rule(rules), rules),
        "host_name": col("host").rlike(rf"(^|[.-])({BLOCKLIST_KEYWORDS})[.-]"),
    }
    basis = coalesce(
        *(when(verdict.isNotNull(), name) for name, verdict in label_sources.items())
    )
    parsed_df = df.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed_df.select(
        "url", coalesce(*label_sources.values()).alias("blocked"), basis.alias("basis")
    )


def evaluate_on_held_out_hosts(
    labelled_df: DataFrame, n_folds: int = 3, fold: int = 0, **tree_options
) -> DataFrame:
    """Return ``n, n_blocked, accuracy, precision, recall`` on one fold of hosts after training on the other folds.

    The split is grouped by host, because URLs on the same host are so similar that the trees could memorize them.
    """
    is_held_out = pmod(xxhash64(extract_host("url")), lit(n_folds)) == fold
    labelled_df = labelled_df.select("url", "blocked").where(col("blocked").isNotNull())
    scored_df = UrlClassifier.fit(
        labelled_df.where(~is_held_out), **tree_options
    ).score(labelled_df.where(is_held_out))
    actual = col("blocked")
    predicted = col("block_probability") > 0.5
    return scored_df.agg(
        count("*").alias("n"),
        count_if(actual).alias("n_blocked"),
        try_divide(count_if(actual == predicted), count("*")).alias("accuracy"),
        try_divide(count_if(actual & predicted), count_if(predicted)).alias(
            "precision"
        ),
        try_divide(count_if(actual & predicted), count_if(actual)).alias("recall"),
    )
