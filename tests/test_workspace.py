"""Tests that materialized intermediate tables are compressed."""

from pyspark.sql.functions import base64, col, md5, unhex

from corater.sources.workspace import materialize


def test_random_ids_compress_to_under_one_byte_per_character(spark):
    n_rows, id_length = 20_000, 22
    # Synthetic IDs have no repeated patterns, but use an alphabet of only 64 characters.
    id_col = base64(unhex(md5(col("id").cast("string")))).substr(1, id_length)
    materialized_df = materialize(
        spark.range(n_rows, numPartitions=1).select(id_col.alias("user_id"))
    )

    assert materialized_df.distinct().count() == n_rows
    assert materialized_df.select("_metadata.file_size").first()[0] < id_length * n_rows
