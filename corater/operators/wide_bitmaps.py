"""Variable-width bitmap signatures for pruning candidate pairs of large sets without joining on their members.

Each member hashes to one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
symmetric difference. The fixed 64-bit signature stored with every set saturates at a few hundred members, so here each
pair is compared at a width of four to eight bits per member of its smaller set. Widths are powers of two, so a set
needs only a few bitmaps, regardless of how many pairs it appears in. Wide bitmaps are split into pages so that no
single row or task has to hold a very large bitmap in full.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    zip_with,
)

from corater.operators.skew import repartition_evenly
from corater.sources.workspace import materialize

BITS_PER_MEMBER = 4
WORDS_PER_PAGE = 1024


def with_symmetric_difference_bound(
    pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add ``n_apart``, a lower bound on the size of each pair's symmetric difference.

    ``pairs`` must be materialized and deduplicated, and include the set sizes ``size_1`` and ``size_2``.
    """
    exponent = ceil(log2(least("size_1", "size_2") * BITS_PER_MEMBER / 64))
    pairs_with_width = pairs.withColumn(
        "_n_words", F.pow(2.0, greatest(exponent, lit(0))).cast("bigint")
    )
    bitmap_keys = pairs_with_width.select(
        explode(array("item_1", "item_2")).alias("item"), "_n_words"
    ).distinct()
    pages = materialize(_build_bitmap_pages(materialize(bitmap_keys), memberships))
    pair_pages = repartition_evenly(
        pairs_with_width.withColumn("_page", _explode_pages())
    )
    for suffix in ("_1", "_2"):
        side_pages = pages.withColumnsRenamed(
            {"item": f"item{suffix}", "words": f"words{suffix}"}
        )
        pair_pages = pair_pages.join(side_pages, [f"item{suffix}", "_n_words", "_page"])
    xor_bit_counts = zip_with(
        "words_1", "words_2", lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    hamming_distance = aggregate(xor_bit_counts, lit(0), lambda acc, x: acc + x)
    return pair_pages.groupBy(*pairs.columns).agg(
        F.sum(hamming_distance).alias("n_apart")
    )


def _build_bitmap_pages(wanted: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build a paged bitmap for each set and width in ``wanted``, as ``item, _n_words, _page, words`` rows."""
    key_cols = ["item", "_n_words"]
    bit_index = "pmod(xxhash64(3, member), 64 * _n_words)"
    member_bits = memberships.join(wanted, "item").selectExpr(
        *key_cols,
        f"{bit_index} div 64 word",
        f"shiftleft(1L, int({bit_index} % 64)) bits",
    )
    page_start = col("_page") * WORDS_PER_PAGE
    word_indexes = explode(
        sequence(page_start, least(page_start + WORDS_PER_PAGE, "_n_words") - 1)
    )
    return (
        member_bits.union(
            wanted.withColumn("_page", _explode_pages()).select(
                *key_cols, word_indexes, lit(0)
            )
        )
        .groupBy(*key_cols, "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(*key_cols, expr(f"word div {WORDS_PER_PAGE}").alias("_page"))
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"].alias("words"))
    )


def _explode_pages() -> Column:
    return expr(f"explode(sequence(0L, (_n_words - 1) div {WORDS_PER_PAGE}))")
