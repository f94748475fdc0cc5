"""Quality filtering with two hard rules, followed by an isolation forest over heuristic text statistics.

The forest scores anomalies without supervision. Labels are used to calibrate the score threshold.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    floor,
    greatest,
    lit,
    when,
    xxhash64,
)

from corater.llm.batches import (
    EncodedWords,
    get_utf8_buffers,
    encode_words,
    map_texts,
    offsets_to_segment_ids,
    sum_segments,
)
from corater.llm.isolation_forest import IsolationForest
from corater.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_bare_words",
    "n_echoes",
)

_SCORE_STEPS = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Settings for training the isolation forest and calibrating its threshold.

    Trees are trained on a sample of at most ``sample_rows`` documents: labeled ones first, then unlabeled ones if there
    are too few. Trees are kept small because low-quality documents form clusters, whose members would mask each other
    in a large tree. Dropping a good document costs ``drop_cost`` times as much as keeping a bad one. Unless both label
    classes are present, the threshold is ``default_threshold``.
    """

    n_trees: int = 400
    rows_per_tree: int = 24
    sample_rows: int = 10_000
    drop_cost: float = 3.0
    default_threshold: float = 0.65
    seed: int = 0


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score ``docs(doc_id, text)``, adding ``anomaly_score, threshold, kept`` to :func:`compute_rule_statistics`.

    A document is kept if it passes the hard rules and scores below the threshold. The threshold minimizes the
    misclassification cost over all rows of ``labels(doc_id, quality)`` that pass the rules; ties use the middle value.

    Null or wordless text has zero counts and fails the rules. Duplicate rows and rows with null ids are preserved.
    Null labels are ignored, and an id with conflicting labels is treated as bad. Other columns are ignored, and empty
    input returns no rows. Long texts are processed whole, using about 20x their size in memory.
    """
    stats_df = materialize(compute_rule_statistics(docs)).withColumn(
        "features", _build_features()
    )
    passing_df = stats_df.where(~col("base_failed")).select("doc_id", "features")
    if labels is None:
        passing_df = passing_df.withColumn("good", lit(None).cast("boolean"))
    else:
        doc_labels_df = labels.groupBy("doc_id").agg(
            (F.min("quality") > 0).alias("good")
        )
        passing_df = materialize(
            passing_df.join(materialize(doc_labels_df), "doc_id", "left")
        )

    points = _sample_training_points(passing_df, settings)
    score = _anomaly_score(
        IsolationForest.grow(
            points, settings.n_trees, settings.rows_per_tree, settings.seed
        )
    )
    threshold = _calibrate_threshold(
        passing_df.where(col("good").isNotNull()).withColumn("score", score), settings
    )
    return (
        stats_df.withColumns({"anomaly_score": score, "threshold": lit(threshold)})
        .withColumn("kept", ~col("base_failed") & (col("anomaly_score") < threshold))
        .drop("features")
    )


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``STATISTIC_COLUMNS`` counts over the full text, and ``base_failed`` for each document.

    ``word_chars`` counts code points. Only non-blank lines are counted, and ``n_dup_lines`` counts duplicates of an
    earlier line. ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text. ``n_bare_words``
    counts punctuation-only words, and ``n_echoes`` counts words equal to the previous word. A text fails if it has
    fewer than 10 words or more than 20% repeated words.
    """
    stats_df = map_texts(
        docs.select("doc_id", "text"),
        _compute_text_statistics,
        ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
    )
    n_words = col("n_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return stats_df.withColumn("base_failed", fails_rules)


def _build_features() -> Column:
    """Build the feature vector from ratios in [0, 1] rather than counts, so long texts are not penalized."""
    ratios = [
        ("n_words", "word_chars"),
        ("n_symbols", "word_chars"),
        ("n_capitals", "word_chars"),
        ("n_punctuation", "word_chars"),
        ("n_bare_words", "n_words"),
        ("n_echoes", "n_words"),
        ("n_repeat_words", "n_words"),
        ("n_dup_lines", "n_lines"),
    ]
    return array(
        *(
            col(numerator) / greatest(denominator, lit(1))
            for numerator, denominator in ratios
        )
    )


def _sample_training_points(
    passing_df: DataFrame, settings: ForestSettings
) -> np.ndarray:
    """Sample the rows with the lowest seeded hash, labeled first. Tasks prefilter so they only send likely rows."""
    is_unlabeled = col("good").isNull()
    sample_key = xxhash64(lit(settings.seed), "doc_id", "features") / 2.0**64 + 0.5
    n_labeled, n_unlabeled = passing_df.agg(
        F.count("good"), count_if(is_unlabeled)
    ).first()
    candidates_df = passing_df.where(
        sample_key * when(is_unlabeled, n_unlabeled).otherwise(n_labeled)
        <= 2 * settings.sample_rows
    )
    sample = (
        candidates_df.orderBy(is_unlabeled, sample_key)
        .limit(settings.sample_rows)
        .select("features")
        .collect()
    )
    return np.array([row.features for row in sample])


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in batches:
            yield pa.array(
                forest.score(features.flatten().to_numpy().reshape(len(features), -1))
            )

    return score("features")


def _calibrate_threshold(labeled_df: DataFrame, settings: ForestSettings) -> float:
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1))
    for is_good, bucket, count in (
        labeled_df.groupBy("good", floor(col("score") * _SCORE_STEPS)).count().collect()
    ):
        histogram[int(is_good), bucket] = count
    if not (bad_counts.any() and good_counts.any()):
        return settings.default_threshold
    cost = bad_counts.cumsum() + settings.drop_cost * (
        good_counts.sum() - good_counts.cumsum()
    )
    min_cost_buckets = np.flatnonzero(cost == cost.min())
    return float(min_cost_buckets[len(min_cost_buckets) // 2] + 1) / _SCORE_STEPS


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = vocabulary, codes, offsets = encode_words(texts)
    data, word_offsets = get_utf8_buffers(vocabulary)
    doc_indices = offsets_to_segment_ids(offsets)

    def count_chars_per_word(characters: str) -> np.ndarray:
        return sum_segments(
            np.isin(np.arange(256), list(characters.encode()))[data], word_offsets
        )

    def sum_per_doc(per_word: np.ndarray) -> np.ndarray:
        return sum_segments(per_word[codes], offsets)

    punctuation_counts = count_chars_per_word(string.punctuation)
    n_lines, n_distinct_lines = _count_lines(texts)
    repeats_previous = (codes[1:] == codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    counts = {
        "n_words": np.diff(offsets),
        "word_chars": sum_per_doc(pc.utf8_length(vocabulary).to_numpy()),
        "n_symbols": sum_per_doc(count_chars_per_word(SYMBOLS)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": sum_segments(
            _flag_repeated_ngrams(words, doc_indices), offsets
        ),
        "n_lines": n_lines,
        "n_capitals": sum_per_doc(count_chars_per_word(string.ascii_uppercase)),
        "n_punctuation": sum_per_doc(punctuation_counts),
        "n_bare_words": sum_per_doc(punctuation_counts == np.diff(word_offsets)),
        "n_echoes": np.bincount(
            doc_indices[1:][repeats_previous], minlength=len(texts)
        ),
    }
    return [counts[name] for name in STATISTIC_COLUMNS]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    doc_indices = offsets_to_segment_ids(lines.offsets.to_numpy()).astype(np.int64)[
        has_word
    ]
    distinct_keys = np.unique(
        doc_indices << 32
        | lines.values.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _flag_repeated_ngrams(words: EncodedWords, doc_indices: np.ndarray) -> np.ndarray:
    """Flag each word that is part of an n-gram occurring more than once in its text. N-grams are compared exactly."""
    starts = np.flatnonzero(
        doc_indices[REPEAT_WINDOW - 1 :] == doc_indices[: 1 - REPEAT_WINDOW]
    )
    ngrams = np.stack(
        [doc_indices[starts], *(words.codes[starts + i] for i in range(REPEAT_WINDOW))],
        axis=1,
    )
    binary_type = pa.binary(ngrams.itemsize * ngrams.shape[1])
    ngram_codes = (
        pa.Array.from_buffers(binary_type, len(starts), [None, pa.py_buffer(ngrams)])
        .dictionary_encode()
        .indices
    )
    repeated_starts = starts[(np.bincount(ngram_codes) > 1)[ngram_codes]]
    is_repeated = np.zeros(len(doc_indices), bool)
    for i in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + i] = True
    return is_repeated
