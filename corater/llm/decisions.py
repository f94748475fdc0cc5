"""Join per-document decisions back to the document texts, which are far larger.

A row of a Parquet table is identified by its location (the ``place`` column): its file path and row index. Unlike an
id, a location is always non-null and unique. Locations are also dense, so a decision takes one bit, and the bitmaps
for half a billion rows can be broadcast without shuffling the texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    expr,
    getbit,
    regexp_replace,
    shiftright,
    struct,
    substring,
    when,
)

from corater.sources.workspace import materialize

# Spark's bitmaps have a fixed size of 4 KB.
ROWS_PER_BITMAP = 32_768
BROADCAST_BITMAPS = 16_384


def row_location(df: DataFrame) -> Column:
    """Return a ``file, row`` struct that identifies each row of a Parquet scan."""
    return struct(
        source_file_path(df).alias("file"),
        df.metadataColumn("_metadata")["row_index"].alias("row"),
    )


def source_file_path(df: DataFrame) -> Column:
    """Return a row's file path without the URI scheme, which batch and streaming readers format differently."""
    return regexp_replace(df.metadataColumn("_metadata")["file_path"], r"^[^/]*/+", "")


def build_flag_bitmaps(decisions_df: DataFrame, **flags: Column) -> DataFrame:
    """Group ``place`` locations by ``block`` and materialize one bitmap per flag, marking the rows where it is true."""
    bits_df = decisions_df.select(
        _block_key().alias("block"),
        *(when(flag, _bit_index()).alias(name) for name, flag in flags.items()),
    )
    # Shuffle bit positions rather than partial bitmaps, since every task could build one bitmap for every block.
    grouped = bits_df.repartition("block").groupBy("block")
    return materialize(
        grouped.agg(*(bitmap_construct_agg(name).alias(name) for name in flags))
    )


def with_flags(df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Add the flags from :func:`build_flag_bitmaps` to rows with a ``place`` column. Rows with no decision get false.

    Up to ``BROADCAST_BITMAPS`` bitmaps are broadcast. Beyond that, a shuffle hash join on the block avoids a sort.
    """
    flag_names = bitmaps_df.drop("block").columns
    can_broadcast = bitmaps_df.count() * len(flag_names) <= BROADCAST_BITMAPS
    bitmaps_df = (
        broadcast(bitmaps_df) if can_broadcast else bitmaps_df.hint("shuffle_hash")
    )
    joined_df = df.withColumn("block", _block_key()).join(bitmaps_df, "block", "left")
    return joined_df.select(
        *df.columns, *(_is_bit_set(name).alias(name) for name in flag_names)
    )


def _block_key() -> Column:
    return struct(
        "place.file", expr(f"place.row DIV {ROWS_PER_BITMAP}").alias("number")
    )


def _bit_index() -> Column:
    return col("place.row") % ROWS_PER_BITMAP


def _is_bit_set(bitmap_col: str) -> Column:
    bit = _bit_index().cast("int")
    byte = conv(F.hex(substring(bitmap_col, shiftright(bit, 3) + 1, 1)), 16, 10).cast(
        "int"
    )
    return getbit(byte, bit % 8).eqNullSafe(1)
