"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TaskSubmitter = Callable[[Callable[[], Any]], Future]


def start_session(
    app_name: str = "corater", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partition counts come from ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Iterations and micro-batches reuse the same generated code, which the default codegen cache would evict.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings or {})
        .getOrCreate()
    )
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks concurrently and return their results in submission order.

    Running small Spark jobs sequentially leaves most cores idle, so overlapping them improves utilization.
    """
    with in_background(spark, len(tasks)) as submit:
        futures = list(map(submit, tasks))
    return [future.result() for future in futures]


@contextmanager
def in_background(spark: SparkSession, n_threads: int = 1) -> Iterator[TaskSubmitter]:
    """Yield a function that submits tasks to a thread pool. On exit, wait for all tasks and raise if any failed."""
    futures: list[Future] = []

    def submit(task: Callable[[], Any]) -> Future:
        futures.append(
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
        )
        return futures[-1]

    with ThreadPoolExecutor(n_threads) as pool:
        yield submit
    for future in futures:
        future.result()
