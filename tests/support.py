"""Test helpers for building small inputs and comparing DataFrames against expected rows or DuckDB results."""

import json
import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from corater.plans.common_sql import HAS_IDS
from corater.session import run_concurrently
from corater.sources.dataset import SCHEMAS

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_ratings_df(spark: SparkSession, rows) -> DataFrame:
    """Create a ratings DataFrame from ``(user, business, stars)`` tuples, numbered in input order."""
    numbered_rows = [
        (n, user, business, float(stars))
        for n, (user, business, stars) in enumerate(rows, 1)
    ]
    return spark.createDataFrame(numbered_rows, SCHEMAS["ratings"])


def make_requests_df(spark: SparkSession, pairs) -> DataFrame:
    """Create a requests DataFrame from ``(user, business)`` tuples, numbered in input order."""
    return spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs, 1)], SCHEMAS["rating_requests"]
    )


def read_rater_sets(data_dir, table: str = "ratings") -> dict[str, set[str]]:
    """Return the set of users who rated each business, using DuckDB instead of Spark."""
    sql = f"SELECT business_id, list(user_id) FROM {table} WHERE {HAS_IDS} GROUP BY ALL"
    return {
        business: set(users) for business, users in collect_rows(run_sql(data_dir, sql))
    }


def read_csv_lines(path) -> list[str]:
    """Return the lines of a CSV output directory, concatenating part files in name order under a single header."""
    parts = [
        part.read_text().splitlines() for part in sorted(Path(path).glob("part-*"))
    ]
    assert len({lines[0] for lines in parts}) == 1
    return [parts[0][0], *(line for lines in parts for line in lines[1:])]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@dataclass
class JobMetrics:
    """Aggregated Spark metrics: job count, rows shuffled or written, shuffle bytes, and input bytes and rows."""

    n_jobs: int = 0
    n_rows: int = 0
    shuffled_bytes: int = 0
    read_bytes: int = 0
    read_rows: int = 0


def measure_job_metrics(
    spark: SparkSession, log_dir: Path, *steps: Callable[[], object]
) -> list[JobMetrics]:
    """Run steps concurrently and return the metrics of each, parsed from an event log written to ``log_dir``."""
    sc, run_id = spark.sparkContext, uuid.uuid4().hex
    metrics_by_group = {
        f"{run_id}-{index}": JobMetrics() for index in range(len(steps))
    }

    def run_step(group_id: str, step: Callable[[], object]) -> None:
        sc.setJobGroup(group_id, "measured step")
        step()

    jvm, scala_sc = spark._jvm, sc._jsc.sc()
    log_conf = (
        scala_sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        run_id, jvm.scala.Option.empty(), log_uri, log_conf
    )
    listener.start()
    scala_sc.listenerBus().addToEventLogQueue(listener)
    try:
        run_concurrently(
            spark,
            *(
                partial(run_step, *args)
                for args in zip(metrics_by_group, steps, strict=True)
            ),
        )
        scala_sc.listenerBus().waitUntilEmpty(120_000)
    finally:
        scala_sc.removeSparkListener(listener)
        listener.stop()

    metrics_by_stage = {}
    with (log_dir / run_id).open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerJobStart":
                totals = metrics_by_group.get(
                    event["Properties"].get("spark.jobGroup.id"), JobMetrics()
                )
                totals.n_jobs += 1
                metrics_by_stage |= dict.fromkeys(event["Stage IDs"], totals)
            elif (metrics := event.get("Task Metrics")) and event[
                "Stage ID"
            ] in metrics_by_stage:
                totals, shuffle = (
                    metrics_by_stage[event["Stage ID"]],
                    metrics["Shuffle Write Metrics"],
                )
                totals.n_rows += (
                    shuffle["Shuffle Records Written"]
                    + metrics["Output Metrics"]["Records Written"]
                )
                totals.shuffled_bytes += shuffle["Shuffle Bytes Written"]
                totals.read_bytes += metrics["Input Metrics"]["Bytes Read"]
                totals.read_rows += metrics["Input Metrics"]["Records Read"]
    return list(metrics_by_group.values())


def run_queries_concurrently(spark: SparkSession, data_dir: str, queries) -> dict:
    """Map each query to a future of its Arrow table. Runs concurrently, as queries on small tables mostly wait."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for query in queries
        }


def run_sql(data_dir, sql: str):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table into a list of tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_normalize_value(row) for row in arrow_table.to_pylist()]


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows, ignoring order and comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(
            map(
                _normalize_value, rows if isinstance(rows, list) else collect_rows(rows)
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql: str) -> None:
    """Assert that ``result`` has the same column names, top-level types and rows as the DuckDB query result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(actual, expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return int(value.timestamp()) if isinstance(value, datetime) else value


def _sort_key(row: tuple):
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
