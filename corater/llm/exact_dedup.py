"""Incremental exact deduplication of a directory of documents, using stateful streaming.

One stream logs the digest and row location (``place``) of each new document. A second stores the id and location of
the first occurrence of each digest in RocksDB, with no TTL. Later documents with the same digest are duplicate
candidates (hits). Once the streams have caught up, all new candidates are verified in one pass: both texts are read
from the source and compared in full, so hash collisions cannot cause false matches. Neither the state store nor the
logs contain document text.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from corater.llm.decisions import (
    build_flag_bitmaps,
    source_file_path,
    row_location,
    with_flags,
)
from corater.llm.expressions import WHITESPACE, null_to_empty
from corater.llm.tables import get_source_path
from corater.operators.skew import skew_safe_join
from corater.sources.dataset import stream_files
from corater.sources.stored_tables import AppendTable
from corater.sources.workspace import materialize, new_scratch_path
from corater.streaming.job import STATE_STORE_DEFAULTS, StreamJob

BYTES_PER_BATCH = 1024**4
# Files are hashed into this many buckets, so that verification reads only the buckets containing rows it needs.
FILE_BUCKETS = 4096

_LOCATION_TYPE = "struct<file: string, row: bigint>"
_OCCURRENCE_SCHEMA = f"doc_id bigint, n_code_points int, digest string, place {_LOCATION_TYPE}, seen_at bigint"


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison by removing all ASCII whitespace. Null becomes the empty string."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, null_to_empty(text)
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


class ExactDeduplicator(StreamJob):
    """Groups the documents in the Parquet files at ``source`` by their text, ignoring whitespace.

    The files must have ``doc_id`` and ``text`` columns. New files may arrive between calls to :meth:`update`, but
    existing files must not change. ``folder`` stores the state and logs; reuse it to resume, including after an
    interruption. The groups do not depend on ``digest``: a weak hash only produces more collisions to resolve.
    If ``schema`` is omitted, it is inferred from the files.

    Null text is treated as empty. Duplicate rows are counted individually, and exactly one row per group is kept.
    Null ids rank last in tie-breaking. Other columns do not affect grouping, and empty input produces no rows. Very
    long texts are compared in full, using a few times their size in memory.
    """

    output_mode = "update"
    # Batches are few and large, so keeping a state store open per partition would use memory without saving time.
    state_settings = STATE_STORE_DEFAULTS | {
        "spark.sql.streaming.stateStore.unloadOnCommit": "true"
    }

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str | None = None,
        digest: Callable[[Column], Column] = sha256,
        bytes_per_batch: int = BYTES_PER_BATCH,
        schema: StructType | None = None,
    ):
        super().__init__(spark, folder or new_scratch_path(spark))
        self.source = source
        self.schema = schema
        self.digest = digest
        self.bytes_per_batch = bytes_per_batch
        log_schema = f"{_OCCURRENCE_SCHEMA}, first_id bigint, first_place {_LOCATION_TYPE}, batch string"
        self.noted = AppendTable(spark, self.path("noted"), log_schema)
        # One row per verified batch, plus one per candidate whose text differs from its digest's first occurrence.
        self.checks = AppendTable(
            spark,
            self.path("checks"),
            f"batch string, place {_LOCATION_TYPE}, variant string",
        )

    @classmethod
    def of_rows(cls, docs: DataFrame) -> "ExactDeduplicator":
        """Create a deduplicator for a DataFrame. Stored tables are read in place; others are staged in scratch space."""
        source = get_source_path(docs)
        if source is None:
            source = new_scratch_path(docs.sparkSession)
            docs.write.parquet(source)
        return cls(docs.sparkSession, source, schema=docs.schema)

    def update(self) -> "ExactDeduplicator":
        """Ingest all files that have not been processed yet."""
        new_docs = stream_files(
            self.spark, self.source, self._documents().schema, self.bytes_per_batch
        )
        occurrences = new_docs.select(
            col("doc_id").cast("bigint"),
            length(null_to_empty("text")).alias("n_code_points"),
            self.digest(remove_whitespace("text")).alias("digest"),
            row_location(new_docs).alias("place"),
            unix_micros(current_timestamp()).alias("seen_at"),
        )
        log_path = self.path("sightings")
        writer = occurrences.writeStream.option(
            "checkpointLocation", self.path("sightings-checkpoint")
        )
        writer.trigger(availableNow=True).start(log_path, "parquet").awaitTermination()
        self.start(
            stream_files(self.spark, log_path, _OCCURRENCE_SCHEMA, self.bytes_per_batch)
        ).awaitTermination()
        self.check_hits()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union each micro-batch's occurrences with one state row per digest, holding its first occurrence."""
        state = stream.groupBy("digest").agg(
            F.min(struct("seen_at", "doc_id", "place")).alias("first")
        )
        return stream.unionByName(state, allowMissingColumns=True)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Log each occurrence with the id of its digest's first document, plus that document's location for hits."""
        state = batch.where(col("first").isNotNull()).select("digest", "first")
        first_location = when(col("place") != col("first.place"), col("first.place"))
        occurrences = (
            batch.where(col("first").isNull()).drop("first").join(state, "digest")
        )
        log_columns = {
            "first_id": col("first.doc_id"),
            "first_place": first_location,
            "batch": lit(label),
        }
        self.noted.append(occurrences.withColumns(log_columns), label)

    def check_hits(self) -> None:
        """Verify the duplicate candidates of all pending batches, reading each file once for all of them.

        A file is read a second time only on a hash collision, to store the differing texts as ``variant``.
        """
        unverified = self.noted.read().join(
            self._checked_batches(), "batch", "left_anti"
        )
        pending_batches = materialize(unverified.select("batch").distinct())
        if pending_batches.isEmpty():
            return
        candidates = unverified.where(col("first_place").isNotNull())
        # Full texts are deduplicated map-side, so a duplicate group of any size shuffles only one text per task.
        distinct_texts = (
            self._texts_of(candidates).select("digest", "variant").distinct()
        )
        collisions = materialize(
            distinct_texts.groupBy("digest").count().where(col("count") > 1)
        )
        variants = self.checks.read().limit(0)
        if not collisions.isEmpty():
            variants = self._variants(
                candidates.join(collisions, "digest", "left_semi")
            )
        self.checks.append(
            pending_batches.unionByName(variants, allowMissingColumns=True)
        )

    def result(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, digest, place`` for every document from completed updates.

        Each group keeps the document with the most code points in its original text, breaking ties by lowest id.
        """
        verified = (
            self.noted.read()
            .join(self._checked_batches(), "batch", "left_semi")
            .join(self.checks.read().select("place", "variant"), "place", "left")
            .withColumn("content", struct("digest", "variant"))
        )
        sort_key = struct(
            -col("n_code_points"), col("doc_id").isNull(), "doc_id", "place"
        )
        groups = verified.groupBy("content").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("group_size")
        )
        # Most texts are unique and are their own canonical row, so only duplicate groups are written and joined back.
        canonical = coalesce("keeper", sort_key)
        return skew_safe_join(
            verified, groups.where(col("group_size") > 1), "content"
        ).select(
            "doc_id",
            canonical["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (col("place") == canonical["place"]).alias("kept"),
            "digest",
            "place",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all their source columns."""
        return self._rows_at(
            build_flag_bitmaps(self.result(), wanted=col("kept"))
        ).select("document.*")

    def _checked_batches(self) -> DataFrame:
        return self.checks.read().select("batch").dropna()

    def _texts_of(self, candidates: DataFrame) -> DataFrame:
        """Return ``place, is_first, variant, digest``: the normalized texts of candidates and first occurrences."""
        first_locations = (
            candidates.select(col("first_place").alias("place"))
            .distinct()
            .withColumn("is_first", lit(True))
        )
        locations = first_locations.union(candidates.select("place", lit(False)))
        return (
            self._rows_at(
                build_flag_bitmaps(
                    locations, wanted=lit(True), is_first=col("is_first")
                )
            )
            .select(
                "place", "is_first", remove_whitespace("document.text").alias("variant")
            )
            .withColumn("digest", self.digest(col("variant")))
        )

    def _variants(self, candidates: DataFrame) -> DataFrame:
        """Return ``place, variant`` for candidates whose text differs from their digest's first occurrence."""
        texts = materialize(self._texts_of(candidates))
        first_texts = texts.where("is_first").select(
            "digest", col("variant").alias("first_text")
        )
        return (
            texts.join(first_texts, "digest")
            .where(col("variant") != col("first_text"))
            .select("place", "variant")
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.load(self.source, "parquet", self.schema)

    def _rows_at(self, bitmaps: DataFrame) -> DataFrame:
        """Return ``place, document`` and the flag columns for the rows that ``bitmaps`` flags as ``wanted``."""
        documents = self._documents()
        buckets = {
            bucket
            for (bucket,) in bitmaps.select(_file_bucket(col("block.file")))
            .distinct()
            .collect()
        }
        bucket_mask = lit(
            "".join("y" if bucket in buckets else "n" for bucket in range(FILE_BUCKETS))
        )
        pruned_docs = documents.where(
            substring(bucket_mask, _file_bucket(source_file_path(documents)) + 1, 1)
            == "y"
        )
        docs_with_location = pruned_docs.select(
            row_location(documents).alias("place"), struct(*documents).alias("document")
        )
        return with_flags(docs_with_location, bitmaps).where("wanted")


def _file_bucket(file_path: Column) -> Column:
    return pmod(F.hash(file_path), lit(FILE_BUCKETS))
