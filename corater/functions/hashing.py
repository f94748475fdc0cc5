"""Deterministic hash expressions. They depend only on input values, so reruns and task retries give the same result."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, expr, lit, pmod, struct, xxhash64

MINHASH_FAMILY = "xxhash64(xxhash64(seed, member), position)"


def minhash(member_col: str, n_hashes: int, seed: int) -> Column:
    """Aggregate ``member_col`` into a MinHash signature: the minimum of each of ``n_hashes`` hash functions.

    The string is hashed once per row; each signature position then rehashes that 64-bit value.
    """
    min_exprs = (
        f"min(xxhash64(xxhash64({seed}L, `{member_col}`), {i}))"
        for i in range(n_hashes)
    )
    return expr(f"array({', '.join(min_exprs)})")


def minhash_argmin(member_col: str, n_hashes: int, seed: int) -> Column:
    """Aggregate the 64-bit hash of the member that attains the minimum at each :func:`minhash` position."""
    member_hash = f"xxhash64({seed}L, `{member_col}`)"
    argmin_exprs = (
        f"min_by({member_hash}, xxhash64({member_hash}, {i}))" for i in range(n_hashes)
    )
    return expr(f"array({', '.join(argmin_exprs)})")


def minhash_from_member_hashes(hashes_col: str, n_hashes: int) -> Column:
    """Compute the :func:`minhash` signature from an array of the member hashes that :func:`minhash_argmin` uses."""
    min_expr = f"array_min(transform(`{hashes_col}`, name -> xxhash64(name, at)))"
    return expr(f"transform(sequence(0, {n_hashes - 1}), at -> {min_expr})")


def band_hashes(signature_col: str, n_bands: int, band_size: int) -> Column:
    """Hash each band of ``band_size`` consecutive signature values to a 64-bit LSH bucket key."""
    key_exprs = (
        f"xxhash64(slice(`{signature_col}`, {band * band_size + 1}, {band_size}))"
        for band in range(n_bands)
    )
    return expr(f"array({', '.join(key_exprs)})")


def set_fingerprint(member_col: str) -> Column:
    """Aggregate distinct members into an order-independent 128-bit fingerprint."""
    return struct(
        bit_xor(xxhash64(lit(1), member_col)).alias("low"),
        bit_xor(xxhash64(lit(2), member_col)).alias("high"),
    )


def set_bitmap(member_col: str) -> Column:
    """Aggregate members into a 64-bit bitmap, with each member hashed to one bit."""
    return expr(f"bit_or(shiftleft(1L, int(pmod(xxhash64(3, `{member_col}`), 64))))")


def shard_id(key_col: str, n_shards: Column) -> Column:
    """Hash a key to a zero-based shard id."""
    return pmod(xxhash64(key_col), n_shards).cast("int")
