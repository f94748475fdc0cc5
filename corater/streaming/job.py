"""Base class for streaming jobs, with exactly-once micro-batch writes and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corater.sources import filesystem
from corater.sources.workspace import materialize, scratch_scope

# An event can be redelivered at any time, so deduplication state never expires and must be kept off the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """Writes a stream to stored tables. ``job_dir`` holds the tables and the checkpoint; reuse it to resume.

    On restart, Spark replays the incomplete micro-batch with the same batch ID. Every table write is labelled with
    that ID, so committed writes are skipped and only the remaining ones are applied.
    """

    output_mode = "append"
    state_settings = STATE_STORE_DEFAULTS

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a ``trigger_interval`` such as ``'1 minute'``, or else an available-now trigger."""
        self.set_up()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        with _temporary_conf_defaults(stream_df.sparkSession, self.state_settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.path("checkpoint"))
                .start()
            )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the job directory."""
        return filesystem.join(self.folder, name)

    def set_up(self) -> None:
        """Initialize the job before the first micro-batch. Called on every start."""
        return

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch's changes, using ``label`` as the idempotency key."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, and moves downstream work to the caller's
        # session, where adaptive query execution is enabled.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), f"batch{batch_id}")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset config keys, so that a starting query copies them into its own config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
