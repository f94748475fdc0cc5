"""Allow or block URLs by rule, falling back to boosted trees on lexical URL features when no rule matches.

Everything, including training, is implemented with DataFrame functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log2,
    regexp_count,
    replace,
    rint,
    split,
    when,
    zeroifnull,
)

from corater.llm.boosting import BoostedTrees
from corater.llm.expressions import (
    extract_host,
    null_to_empty,
    extract_path,
    extract_query,
    extract_suffix,
)
from corater.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
# Smoothing prior: a suffix needs this many labelled URLs before its block rate weighs as much as the global rate.
SUFFIX_PRIOR_ROWS = 20


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted trees, plus the per-suffix counts of labelled and blocked URLs used to compute two of their features."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float

    @classmethod
    def fit(cls, labelled_df: DataFrame, **tree_options) -> "UrlClassifier":
        """Train on all rows of ``labelled_df(url, blocked)`` with a non-null label."""
        labelled_df = materialize(
            labelled_df.select("url", "blocked").where(col("blocked").isNotNull())
        )
        suffixes_df = materialize(
            labelled_df.groupBy(
                extract_suffix(extract_host("url")).alias("suffix")
            ).agg(
                count("*").alias("n_labelled"), count_if("blocked").alias("n_blocked")
            )
        )
        block_rate = (
            suffixes_df.agg(F.sum("n_blocked") / F.sum("n_labelled")).first()[0] or 0.0
        )
        features_df, feature_cols = _with_features(labelled_df, suffixes_df, block_rate)
        return cls(
            BoostedTrees.fit(features_df, feature_cols, "blocked", **tree_options),
            suffixes_df,
            block_rate,
        )

    def score(self, urls_df: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and ``block_probability`` to a DataFrame with a ``url`` column."""
        features_df, _ = _with_features(urls_df, self.suffixes, self.block_rate)
        return features_df.select(
            *urls_df.columns,
            "host",
            "path",
            self.trees.probability().alias("block_probability"),
        )


def filter_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_probability`` for every row of ``pages_df(page_id, url)``.

    ``rules`` maps a host and path prefix, like ``example.com/en/``, to ``allow`` or ``block``. A rule matches its host
    and all subdomains if the URL's path starts with the prefix. The longest match wins, with ties going to the first
    rule listed. If no rule matches, a URL is blocked when its probability exceeds ``threshold``.

    A null URL, or one without ``://``, has an empty host and path and falls back to the classifier. Duplicate rows
    and null ids are preserved, other columns are ignored, and an empty input gives an empty result.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must say {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    scored_df = classifier.score(pages_df.select("page_id", "url")).withColumn(
        "rule", longest_matching_rule(rules)
    )
    is_blocked = coalesce(
        is_blocked_by_rule(col("rule"), rules), col("block_probability") > threshold
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability"
    )


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits; 0 for an empty string."""
    length = F.length(text)

    def add_term(acc: Column, character: Column) -> Column:
        n = length - F.length(replace(text, character))
        return acc + n * log2(n)

    terms = aggregate(array_distinct(split(text, "")), lit(0.0), add_term)
    return when(length > 0, log2(length) - terms / length).otherwise(0.0)


def is_blocked_by_rule(rule: Column, rules: Mapping[str, str]) -> Column:
    """Return whether ``rule`` is a block rule; null if ``rule`` is null."""
    return when(
        rule.isNotNull(),
        rule.isin([name for name, verdict in rules.items() if verdict == BLOCK]),
    )


def longest_matching_rule(rules: Mapping[str, str]) -> Column:
    """Return the longest rule that matches a row's ``host`` and ``path``; null if none matches."""

    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        return when(host_matches & col("path").startswith(slash + path), rule)

    return coalesce(
        *map(match_rule, sorted(rules, key=len, reverse=True)), lit(None).cast("string")
    )


def _with_features(
    urls_df: DataFrame, suffixes_df: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    """Add URL components and features quantized to at most 250 bins each; also return the feature column names."""
    url = null_to_empty("url")
    host = col("host")
    path = col("path")
    query = col("query")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def match_ratio(text: Column, pattern: str) -> Column:
        return count_matches(text, pattern) / greatest(F.length(text), lit(1))

    n_labelled = zeroifnull("n_labelled")
    count_features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "host_depth": count_matches(host, r"\."),
        "path_depth": count_matches(path, "/[^/]"),
        "n_parameters": count_matches(query, "[^&]+"),
        "host_hyphens": count_matches(host, "-"),
        "n_escapes": count_matches(url, "[%@~]"),
        "suffix_length": F.length("suffix"),
        "suffix_frequency": n_labelled,
    }
    ratio_features = {
        "digit_ratio": match_ratio(url, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "host_vowel_ratio": match_ratio(host, "[aeiou]"),
        "suffix_block_rate": (zeroifnull("n_blocked") + SUFFIX_PRIOR_ROWS * block_rate)
        / (n_labelled + SUFFIX_PRIOR_ROWS),
    }
    scaled_features = {
        **{name: 6 * log2(1 + value) for name, value in count_features.items()},
        **{name: 100 * value for name, value in ratio_features.items()},
        "url_entropy": 10 * entropy(url),
        "host_entropy": 10 * entropy(host),
    }
    features_df = (
        urls_df.withColumns(
            {
                "host": extract_host("url"),
                "path": extract_path("url"),
                "query": extract_query("url"),
            }
        )
        .withColumn("suffix", extract_suffix("host"))
        .join(suffixes_df, "suffix", "left")
        .withColumns(
            {name: rint(value).cast("int") for name, value in scaled_features.items()}
        )
    )
    return features_df, list(scaled_features)
