"""Test SimHash clustering against a bit-by-bit reference hash and brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit, xxhash64

from corater.llm import hamming_tiles, queries, simhash
from corater.llm.hamming_tiles import Shard, split_into_tiles, find_spanning_edges
from tests.llm.support import (
    make_documents_df,
    lowercase_ascii,
    make_edge_case_rows,
    prose,
    read_rows,
    split_words,
)
from tests.support import (
    NO_COALESCE_CONF,
    assert_rows_equal,
    measure_job_metrics,
    collect_rows,
    settings,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bits)]
            for column in zip(*bits, strict=True)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def expected_clusters(fingerprints, radius: int = 2) -> dict[int, frozenset]:
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return find_connected_components(fingerprints, edges)


def expected_rows(rows) -> list[tuple]:
    fingerprints = [reference_simhash(row[1]) for row in rows]
    clusters = expected_clusters(fingerprints)
    sizes = Counter(clusters[value] for value in fingerprints)
    ids_by_cluster = {}
    for row, value in zip(rows, fingerprints, strict=True):
        ids_by_cluster.setdefault(clusters[value], set()).add(row[0])
    return [
        (
            row[0],
            value,
            min(ids_by_cluster[clusters[value]] - {None}, default=None),
            sizes[clusters[value]],
        )
        for row, value in zip(rows, fingerprints, strict=True)
    ]


def test_sample_corpus_matches_reference(spark, medium_dir):
    expected = expected_rows(
        [(row["doc_id"], row["text"]) for row in read_rows(medium_dir)]
    )
    actual = queries.near_duplicate_groups(spark, medium_dir)
    assert_rows_equal(
        actual, [(doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected]
    )


def test_handles_edge_case_rows_and_large_near_duplicate_cluster(spark):
    rows = [
        *make_edge_case_rows(),
        *((200 + n, f"{prose(9, 1500)} edit {n % 40}") for n in range(120)),
    ]
    actual = collect_rows(
        simhash.find_near_duplicates(make_documents_df(spark, rows), tile_rows=4)
    )
    assert_rows_equal(
        [(doc_id, value % 2**64, *rest) for doc_id, value, *rest in actual],
        expected_rows(rows),
    )
    assert len({row[1] for row in actual}) > len({row[2] for row in actual})


@pytest.mark.parametrize(
    ("tile_rows", "tiles_per_shard", "radius"), [(1, 1024, 2), (4, 5, 3), (16, 2, 2)]
)
def test_finds_all_connected_components_for_any_tiling(
    spark, monkeypatch, tile_rows, tiles_per_shard, radius
):
    rng = random.Random(tile_rows)
    # Set one bit per slice so that per-slice popcounts cannot distinguish these fingerprints.
    fingerprints = {
        sum(1 << 3 * i + rng.randrange(3) * (i < 5) for i in range(21))
        for _ in range(60)
    }
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        for _ in range(20):
            fingerprints.add(value - 2**64 * (value >= 2**63))
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    monkeypatch.setattr(hamming_tiles, "TILES_PER_SHARD", tiles_per_shard)
    with settings(spark, NO_COALESCE_CONF):
        fingerprints_df = spark.createDataFrame(
            [(value,) for value in fingerprints], "fingerprint bigint"
        )
        edges = collect_rows(find_spanning_edges(fingerprints_df, radius, tile_rows))
    assert find_connected_components(fingerprints, edges) == expected_clusters(
        fingerprints, radius
    )


def test_fingerprint_of_repeated_shingle_equals_shingle_hash(spark):
    docs = make_documents_df(
        spark, [(n, "w " * n) for n in (3, 256, 257, 258, 259, 514, 70_000)]
    ).coalesce(1)
    assert (
        simhash.compute_fingerprints(docs)
        .where(col("fingerprint") == xxhash64(lit("w w w")))
        .count()
        == 7
    )


def test_tiles_are_well_filled_and_most_tile_pairs_are_pruned():
    shard = Shard.of(
        *split_into_tiles(np.random.default_rng(0).integers(-(2**63), 2**63, 200_000))
    )
    min_size, median_size, max_size = np.quantile(
        [len(tile) for tile in shard.tiles], [0, 0.5, 1]
    )
    assert (
        min_size >= hamming_tiles.TILE_ROWS / 4
        and median_size > 150
        and max_size <= hamming_tiles.TILE_ROWS
    )
    assert sum(1 for _ in shard.near_tiles(shard, 2)) < 0.25 * len(shard.tiles) ** 2 / 2


def test_shuffle_size_scales_linearly_with_fingerprint_count(spark, tmp_path):
    def make_search_job(n: int):
        return lambda: find_spanning_edges(
            spark.range(n).select(xxhash64("id").alias("fingerprint")), 2
        ).count()

    small_metrics, large_metrics = measure_job_metrics(
        spark, tmp_path, make_search_job(50_000), make_search_job(500_000)
    )
    assert large_metrics.shuffled_bytes < 11 * small_metrics.shuffled_bytes


def test_empty_table(spark):
    assert simhash.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
