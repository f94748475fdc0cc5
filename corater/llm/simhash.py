"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using exact tiled comparison of fingerprints.

Fingerprints are computed map-side. Only distinct fingerprints are searched, using :mod:`corater.llm.hamming_tiles`,
and the resulting edges are grouped by a distributed connected components step.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from corater.llm.batches import (
    get_utf8_buffers,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)
from corater.llm.hamming_tiles import TILE_ROWS, find_spanning_edges
from corater.operators.graphs import connected_components
from corater.operators.skew import skew_safe_join
from corater.sources.workspace import materialize

SHINGLE_SIZE = 3
HAMMING_RADIUS = 2
HASH_SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_SIZE,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for each row of ``docs(doc_id, text)``.

    Documents are connected if the Hamming distance between their fingerprints is at most ``radius``, and
    ``component_id`` is the minimum id in the connected component. Exact duplicates share a fingerprint, which is
    searched only once.

    Null and wordless texts have fingerprint 0, which is matched like any other. Duplicate rows are preserved. Rows with
    null ids are included, but ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows. Long texts are hashed whole, using about 60x their size in memory.
    ``tile_rows`` sets the size of each unit of work and does not affect the result.
    """
    fingerprints_df = materialize(compute_fingerprints(docs, shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least_id"), count("*").alias("n")
        )
    )
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), radius, tile_rows)
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    # Most documents have no exact or near duplicate. These singletons skip the component joins and use their own id.
    duplicates_df = (
        distinct_df.join(roots_df, "fingerprint", "left")
        .where(col("root").isNotNull() | (col("n") > 1))
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    components_df = duplicates_df.groupBy("root").agg(
        F.min("least_id").alias("component_id"), F.sum("n").alias("component_size")
    )
    assignments_df = skew_safe_join(duplicates_df, components_df, "root").select(
        "fingerprint", "component_id", "component_size"
    )
    return skew_safe_join(fingerprints_df, assignments_df, "fingerprint").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``doc_id, fingerprint``, setting each bit that is set in over half of the text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces. A shorter text forms
    a single shingle.
    """
    fingerprint_batch = partial(_fingerprint_texts, shingle_words=shingle_words)
    return map_texts(
        docs.select("doc_id", "text"), fingerprint_batch, "fingerprint bigint"
    )


def _fingerprint_texts(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    word_buffer, word_starts = get_utf8_buffers(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.diff(offsets)
    shingle_offsets = lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, n_words > 0)
    )
    doc_indices = offsets_to_segment_ids(shingle_offsets)
    first_word = np.arange(len(doc_indices)) + (offsets - shingle_offsets)[doc_indices]
    starts = word_starts[first_word]
    ends = (
        word_starts[np.minimum(first_word + shingle_words, offsets[doc_indices + 1])]
        - 1
    )
    data = word_buffer.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    hashes = np.array(
        [hash_fn(data[start:end], HASH_SEED) for start, end in spans], np.uint64
    )
    majority_bits = (
        2 * _count_bits(hashes, shingle_offsets) > np.diff(shingle_offsets)[:, None]
    )
    return [np.packbits(majority_bits, bitorder="little").view("<i8")]


def _count_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set bits at each of the 64 bit positions for each segment of ``hashes``.

    Each byte of a 64-bit sum acts as a separate counter (SWAR), so eight passes cover all positions. Sums run over
    chunks of at most 255 hashes so that no counter overflows.
    """
    chunk_offsets = np.union1d(offsets, np.arange(0, len(hashes), 255))
    sums = (
        sum_segments(
            hashes >> bit & 0x0101010101010101, chunk_offsets, np.uint64
        ).astype("<u8")
        for bit in range(8)
    )
    counts = np.stack([packed.view(np.uint8) for packed in sums], axis=1).reshape(
        -1, 64
    )
    prefix_sums = np.vstack(
        [np.zeros(64, np.int64), counts.cumsum(axis=0, dtype=np.int64)]
    )
    return np.diff(prefix_sums[np.searchsorted(chunk_offsets, offsets)], axis=0)
