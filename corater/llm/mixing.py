"""Weighted source mixing that samples whole documents by solving a subset-sum problem for each source's budget.

Each source is repeated in full as many times as fits within its target. To fill the remainder, its documents are
counted by exact size, and the knapsack solver in :mod:`corater.llm.subset_sums` picks how many of each size come
closest. A seeded hash then selects the documents within each size.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    least,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from corater.llm.batches import map_texts, split_words
from corater.llm.subset_sums import fit_counts
from corater.operators.numbering import with_row_numbers
from corater.operators.skew import skew_safe_join
from corater.sources.workspace import materialize

DEFAULT_WEIGHT_CYCLE = (3.0, 1.0, 2.0)
BUDGET_RATIO = 1.5
MAX_REPEATS = 2


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = DEFAULT_WEIGHT_CYCLE,
    budget_share: float = BUDGET_RATIO,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for each row of ``docs(doc_id, text, source)``.

    Sizes are word counts. A budget of ``budget_share`` times the corpus size is split across sources by weight. Each
    target is capped at ``max_repeats`` times its source size, and the excess is redistributed by weight. ``weights``
    is either a mapping from source to weight (unlisted sources get weight 0) or a sequence assigned round-robin to
    the sorted sources, nulls last. ``copies`` is the number of times the document appears in the mix. It depends on
    the rows and ``seed``, not on row order.

    Null is treated as a regular source. Text that is null or has no words has size 0 and is included only in full
    passes over its source. Duplicate rows and null ids are each counted. Columns in ``carry`` are passed through and
    break ties for the extra copy among rows with the same id, source and size; without them the choice is
    nondeterministic. Other columns are ignored, and empty input returns no rows. A very long text is processed
    whole and needs a few times its size in memory.
    """
    # Wrap the source in a struct to get a null-safe join and grouping key.
    keyed_docs = docs.select("doc_id", *carry, struct("source").alias("origin"), "text")
    doc_sizes = materialize(map_texts(keyed_docs, _count_words, "size bigint"))
    histogram = materialize(
        doc_sizes.groupBy("origin", "size").agg(count("*").alias("n_docs"))
    )
    sources = histogram.groupBy("origin").agg(
        F.sum(col("size") * col("n_docs")).alias("source_size")
    )
    targets = _allocate_budget(
        materialize(_assign_source_weights(sources, weights)), budget_share, max_repeats
    )
    quotas = (
        histogram.join(targets, "origin")
        .select("origin.source", "size", "n_docs", "source_size", "target")
        .groupBy("source")
        .applyInPandas(
            lambda size_counts: _plan_source_sampling(size_counts, seed),
            "source string, size bigint, source_size bigint, target double, passes bigint, n_extra bigint",
        )
        .withColumn("origin", struct("source"))
    )
    ranked_docs = with_row_numbers(
        doc_sizes, ["origin", "size"], [xxhash64(lit(seed), "doc_id"), "doc_id", *carry]
    )
    copies = col("passes") + (col("position") <= col("n_extra")).cast("int")
    return skew_safe_join(ranked_docs, quotas, ["origin", "size"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        *carry
    )


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [np.diff(split_words(texts)[1])]


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        map_entries = chain.from_iterable(
            (name, float(weight))
            for name, weight in weights.items()
            if name is not None
        )
        mapped_weight = try_element_at(create_map(*map(lit, map_entries)), source).cast(
            "double"
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            coalesce(mapped_weight, lit(0.0))
        )
    else:
        sources = with_row_numbers(sources, [], [source.asc_nulls_last()])
        weight = lit(list(map(float, weights)))[
            ((col("position") - 1) % len(weights)).cast("int")
        ]
    return sources.select("origin", "source_size", weight.alias("weight"))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Set targets by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    cap = col("source_size").cast("double") * max_repeats
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, cap).otherwise(0))
            ).alias("left"),
            F.sum(when(~is_capped, col("weight"))).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(words_per_weight, totals.left / totals.weight)
        n_capped = totals.n_full


def _plan_source_sampling(histogram: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Compute one source's full passes and extra documents per size.

    The histogram has one row per distinct size, so its length is bounded by the longest document's word count.
    """
    histogram = histogram.sort_values("size").sample(frac=1, random_state=seed)
    passes, remainder = divmod(
        round(histogram["target"].iloc[0]),
        max(1, int(histogram["source_size"].iloc[0])),
    )
    n_extra = fit_counts(
        histogram["size"].to_numpy(), histogram["n_docs"].to_numpy(), remainder
    )
    return histogram.drop(columns="n_docs").assign(passes=passes, n_extra=n_extra)
