"""Naive Bayes language identification on byte trigrams, with out-of-fold scoring to prevent label leakage.

Texts are assigned to folds by a hash of their letters, so duplicates share a fold, and each text is scored with the
counts of the other folds. A wrong label therefore cannot reinforce itself, even if a corpus is its own training set.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, regexp_extract

from corater.llm.batches import (
    get_utf8_buffers,
    map_batches,
    sum_segments,
    iter_text_chunks,
)
from corater.llm.expressions import lower_ascii
from corater.sources.workspace import materialize

UNDETERMINED = "und"
N_FOLDS = 2
# A model trained on fewer letters than this does not recognise even its own language.
MIN_SUPPORT = 1000
# Caps the model size: each language takes 256 KB per fold in every task.
N_LANGUAGES = 256
# Weight of the uniform smoothing mixed into every distribution, so that no trigram has zero probability.
NOISE_SHARE = 0.01

_N_BUCKETS = 2**16
_MAX_TAGS_IN_MEMORY = 64
_LETTER_BYTES = np.array(
    [byte if chr(byte).isalpha() or byte > 127 else 0 for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities by language, fold and hashed trigram. The last language, ``und``, is a uniform baseline."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, **limits: int) -> "TrigramModel":
        """Train on all rows of ``labelled_df(text, lang)``; see :meth:`from_counts`."""
        return cls.from_counts(materialize(count_trigrams(labelled_df)), **limits)

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        min_support: int = MIN_SUPPORT,
        n_languages: int = N_LANGUAGES,
    ) -> "TrigramModel":
        """Build a model from the materialized output of :func:`count_trigrams`, which is also its storage format.

        A tag's support is its letter count excluding its largest fold. The top ``n_languages`` tags by support (ties
        broken alphabetically) are modelled if they reach ``min_support``. Texts with other tags are scored as usual.
        """
        support = (F.sum("n") - F.max("n")).alias("support")
        support_df = (
            counts.groupBy("lang", "fold")
            .agg(F.sum("n").alias("n"))
            .groupBy("lang")
            .agg(support)
        )
        eligible_df = support_df.where(col("support") >= max(1, min_support)).orderBy(
            desc("support"), "lang"
        )
        languages = sorted(row.lang for row in eligible_df.limit(n_languages).collect())
        counts = counts.where(col("lang").isin(languages)).toArrow()
        lang_indices = pc.index_in(
            counts["lang"], pa.array(languages, counts["lang"].type)
        ).to_numpy()
        table = np.zeros((len(languages) + 1, N_FOLDS, _N_BUCKETS), np.float32)
        for shift in range(1, N_FOLDS):
            folds = (counts["fold"].to_numpy() + shift) % N_FOLDS
            table[lang_indices, folds, counts["bucket"].to_numpy()] += counts[
                "n"
            ].to_numpy()
        table[-1] = 1
        table = np.log(
            (1 - NOISE_SHARE) * table / table.sum(axis=2, keepdims=True)
            + NOISE_SHARE / _N_BUCKETS
        )
        table[..., 0] = 0
        return cls((*languages, UNDETERMINED), table)

    @property
    def known_languages(self) -> tuple[str, ...]:
        """The modelled languages, excluding ``und``."""
        return self.languages[:-1]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each text contains a letter, and its log-likelihood under each language."""
        buckets, offsets = _hash_trigrams(texts)
        indices = _get_fold_bucket_indices(buckets, offsets)
        tables = self.log_probabilities
        # Each byte appears in three trigrams, so divide by 3 to count its evidence once.
        scores = np.stack(
            [
                sum_segments(table.take(indices), offsets, np.float64) / 3
                for table in tables
            ],
            axis=1,
        )
        return sum_segments(buckets, offsets) > 0, scores


def count_trigrams(labelled_df: DataFrame) -> DataFrame:
    """Return ``lang, fold, bucket, n`` counts for ``labelled_df(text, lang)``, skipping rows with no language tag."""
    tagged_df = labelled_df.select(language_code("lang").alias("lang"), "text").where(
        col("lang") != UNDETERMINED
    )
    partials_df = map_batches(
        tagged_df,
        _count_partition_trigrams,
        "lang string, fold bigint, bucket bigint, n bigint",
    )
    return partials_df.groupBy("lang", "fold", "bucket").agg(F.sum("n").alias("n"))


def language_code(tag: Column | str) -> Column:
    """Extract the primary language of a tag, e.g. ``en`` from ``en-GB``; null if the tag is invalid."""
    return nullif(
        lower_ascii(regexp_extract(tag, r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1)), lit("")
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each byte of the lowercased texts to a bucket; non-letters map to bucket 0."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    letters = _LETTER_BYTES.take(data)
    codes = np.roll(letters, 1) << 16 | letters << 8 | np.roll(letters, -1)
    buckets = np.maximum(codes * np.uint32(0x9E3779B1) >> 16, 1)
    return (buckets * (letters > 0)).astype(np.intp), offsets


def _get_fold_bucket_indices(buckets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each trigram's flat index into a (fold, bucket) table. The sum of a text's buckets determines its fold."""
    return buckets + np.repeat(
        sum_segments(buckets, offsets) % N_FOLDS * _N_BUCKETS, np.diff(offsets)
    )


def _count_partition_trigrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts_by_lang: dict[str, np.ndarray] = {}
    for metadata, texts in iter_text_chunks(batches):
        for lang in metadata["lang"].unique().to_pylist():
            indices = _get_fold_bucket_indices(
                *_hash_trigrams(texts.filter(pc.equal(metadata["lang"], lang)))
            )
            counts_by_lang[lang] = counts_by_lang.get(lang, 0) + np.bincount(
                indices, minlength=N_FOLDS * _N_BUCKETS
            )
            if len(counts_by_lang) > _MAX_TAGS_IN_MEMORY:
                yield from _flush_counts(counts_by_lang)
    yield from _flush_counts(counts_by_lang)


def _flush_counts(counts_by_lang: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while counts_by_lang:
        lang, counts = counts_by_lang.popitem()
        counts[::_N_BUCKETS] = 0
        nonzero = np.flatnonzero(counts)
        fold, bucket = np.divmod(nonzero, _N_BUCKETS)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "fold": fold,
                "bucket": bucket,
                "n": counts[nonzero],
            }
        )
