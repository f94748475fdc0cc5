"""Tests that skew handling spreads hot keys across tasks without changing results."""

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    nullif,
    row_number,
    sha2,
    spark_partition_id,
    xxhash64,
)

from corater.operators import skew
from corater.operators.numbering import (
    with_running_count,
    with_row_numbers,
    with_surrogate_keys,
)
from corater.operators.ratings import paginate_histories
from corater.plans import inputs
from corater.sources.workspace import materialize
from tests.support import NO_COALESCE_CONF, assert_rows_equal, make_ratings_df, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_df(spark, n_rows: int):
    """Return a DataFrame where a third of the rows have key 0 and `size` is the row count per key."""
    df = spark.range(n_rows, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id div 4 + 1)")
    )
    return materialize(
        df.withColumn("size", count("*").over(Window.partitionBy("key"))).repartition(8)
    )


def largest_task_share(df) -> float:
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_splits_hot_key(spark):
    df = make_skewed_df(spark, 4500)
    joined_df = skew.tiled_join(df, df, ["key"], "size", "id")
    expected_df = df.toDF("id_1", "key", "size").join(
        df.toDF("id_2", "key", "size"), "key"
    )
    checksum_aggs = count("*"), bit_xor(xxhash64("id_1", "id_2"))
    assert (
        joined_df.agg(*checksum_aggs).first() == expected_df.agg(*checksum_aggs).first()
    )
    assert largest_task_share(joined_df) < 0.3


def test_salted_join_splits_hot_key(spark):
    members_df = make_skewed_df(spark, 30_000)
    requests_df = members_df.where("id IN (0, 3, 6, 1)").withColumnRenamed(
        "id", "asker"
    )
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = skew.salted_join(requests_df, members_df, ["key"], "size", "id")
        assert (
            joined_df.select("asker", "id").distinct().count()
            == joined_df.count()
            == 3 * 10_000 + 2
        )
        assert largest_task_share(joined_df) < 0.3


def test_skew_safe_join_lets_aqe_split_hot_key(spark):
    df = make_skewed_df(spark, 200_000).withColumn(
        "load", sha2(col("id").cast("string"), 256)
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        joined_df = skew.skew_safe_join(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.max("load"), F.sum("count"))
        )


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    top_k_df = skew.top_k_per_group(
        make_skewed_df(spark, 300), ["key"], [desc("id")], 2
    )
    assert "2, Partial" in get_executed_plan(top_k_df)
    assert_rows_equal(
        top_k_df.where("key = 0").select("id", "rank_no"), [(297, 1), (294, 2)]
    )


def test_distributed_numbering_matches_window_functions(spark):
    df = make_skewed_df(spark, 2000).withColumn("key", nullif("key", lit(5)))
    window = Window.partitionBy("key").orderBy(desc("id"))
    is_even = col("id") % 2 == 0
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_numbers(df, ["key"], [desc("id")])
        running_count_df = with_running_count(
            df, ["key"], [desc("id")], is_even, "n_even"
        )
        globally_numbered_df = with_row_numbers(df, [], ["id"])
        keyed_df = with_surrogate_keys(df, "sparse", ordered_by="id")
    assert_rows_equal(
        numbered_df, df.select("*", row_number().over(window), col("size").alias("n"))
    )
    assert_rows_equal(running_count_df, df.select("*", count_if(is_even).over(window)))
    assert globally_numbered_df.where("position = id + 1").count() == 2000
    assert [row.id for row in keyed_df.orderBy("sparse").collect()] == list(range(2000))


def test_paginate_histories_fills_all_pages_except_last(spark):
    ratings_df = make_ratings_df(
        spark, [(user, "b", 1) for user in "edcba"] + [("a", "b", 5)]
    )
    expected = [
        ("b", 1, 5, [("a", 5.0), ("b", 1.0)]),
        ("b", 2, 5, [("c", 1.0), ("d", 1.0)]),
        ("b", 3, 5, [("e", 1.0)]),
    ]
    assert_rows_equal(
        paginate_histories(ratings_df, "business_id", "user_id", page_size=2), expected
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_executed_plan(inputs.business_means(spark, small_dir))
    assert "IsNotNull(user_id)" in plan
    assert "LessThan(stars,Infinity)" in plan
    assert "line_no" not in plan
