"""Crash-safe Parquet tables that support incremental appends and upserts.

Each batch is written to its own numbered subdirectory (a part) and is committed by a success marker. A batch may have
a label; a write that repeats a recent label is skipped, which makes replays idempotent. Large batches are partitioned
by key bucket, so lookup cost scales with the number of matches rather than the table size. Concurrent writers are not
supported.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from corater.sources import buckets, filesystem
from corater.sources.workspace import materialize

CHANGES_PER_SNAPSHOT = 8
PARTS_PER_BUNDLE = 8

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_PART_DIR_PATTERN = re.compile(r"(\d{10})-(rows|changes|bundle)(?:\.(\d+))?-(.*)")

# Directories written by this process. Only these are ever deleted.
_owned_paths: set[str] = set()


class Batch(NamedTuple):
    """An appended batch of rows with its label and estimated size in bytes."""

    label: str
    rows: DataFrame
    n_bytes: int


class _TablePart(NamedTuple):
    number: int
    kind: str
    n_buckets: int
    label: str
    path: str


_PartReader = Callable[[Sequence[_TablePart], str], DataFrame]


class _StoredTable(ABC):
    def __init__(
        self, spark: SparkSession, path: str, schema: str, bucket_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.bucket_by = list(bucket_by)
        self._types = {
            field.name: field.dataType for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)

    def create(self, df: DataFrame, label: str | None = None) -> None:
        """Write the initial batch. Does nothing if the table already exists."""
        if not self.exists():
            self._write(df.select(*self.columns), "rows", label)

    def read(self) -> DataFrame:
        """Return the current table contents. The returned DataFrame is unaffected by the next few batches."""
        return self._combine(self._live_parts(), self._read).select(*self.columns)

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the stored rows that match ``lookup_df`` on the join keys ``on`` (default: the bucket columns).

        Only buckets present in ``lookup_df`` are scanned, so ``on`` must include the bucket columns. Materialize
        ``lookup_df`` first: it is read twice, and Spark broadcasts it if small, so only matching rows are shuffled.
        """
        live_parts, on = self._live_parts(), list(on or self.bucket_by)
        keys_df = lookup_df.select(*(col(name).cast(self._types[name]) for name in on))
        bucket_ids = buckets.get_bucket_ids(
            keys_df.select(*self.bucket_by),
            max((part.n_buckets for part in live_parts), default=1),
        )

        def read_matches(parts: Sequence[_TablePart], schema: str) -> DataFrame:
            paths = [
                path
                for part in parts
                for path in buckets.list_partition_paths(
                    self.spark, part.path, part.n_buckets, bucket_ids
                )
            ]
            return self._scan(paths, schema).join(keys_df.distinct(), on, "left_semi")

        return self._combine(live_parts, read_matches).select(*self.columns)

    def as_created(self) -> DataFrame:
        """Return the initial batch, which is retained when later batches are written."""
        return self._read(self._first_part(), self.schema)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(self._is_finished(part) for part in reversed(self._parts()))

    def has(self, label: str | None) -> bool:
        """Return whether a batch with this label has been committed."""
        return any(
            part.label == label and self._is_finished(part) for part in self._parts()
        )

    def rough_size(self) -> int:
        """Estimate the table size in bytes, to within a factor of two."""
        return sum(map(self._rough_size, self._live_parts()))

    def rough_count(self) -> int:
        """Count the rows in the table's files, including superseded ones. Reads only the Parquet footers."""
        return self._read(self._live_parts(), self.schema).count()

    @abstractmethod
    def _live_parts(self) -> list[_TablePart]:
        """Return the committed parts that make up the current table version."""

    @abstractmethod
    def _combine(
        self, live_parts: list[_TablePart], read_parts: _PartReader
    ) -> DataFrame:
        """Load ``live_parts`` with ``read_parts`` and resolve them into the table's current rows."""

    def _parts(self) -> list[_TablePart]:
        matches = (
            _PART_DIR_PATTERN.fullmatch(name)
            for name in filesystem.list_names(self.spark, self.path)
        )
        return [
            _TablePart(
                int(m[1]), m[2], int(m[3] or 1), m[4], filesystem.join(self.path, m[0])
            )
            for m in matches
            if m
        ]

    def _first_part(self) -> list[_TablePart]:
        return list(islice(filter(self._is_finished, self._parts()), 1))

    def _is_finished(self, part: _TablePart) -> bool:
        return filesystem.has_success_marker(self.spark, part.path)

    def _rough_size(self, part: _TablePart) -> int:
        return buckets.estimate_size_bytes(part.n_buckets) or filesystem.get_size_bytes(
            self.spark, part.path
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        """Write a part unbucketed, rewrite it by bucket if it is large, and commit it."""
        part_number = max((part.number for part in self._parts()), default=0) + 1
        if kind == "changes":
            df = df.withColumn("_number", lit(part_number))

        def register_part_path(n_buckets: int) -> str:
            path = filesystem.join(
                self.path, f"{part_number:010d}-{kind}.{n_buckets}-{label or ''}"
            )
            _owned_paths.add(path)
            return path

        path = unbucketed_path = register_part_path(1)
        df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(unbucketed_path)
        if (
            self.bucket_by
            and (
                n_buckets := buckets.get_bucket_count(
                    filesystem.get_size_bytes(self.spark, unbucketed_path)
                )
            )
            > 1
        ):
            path, unbucketed_df = register_part_path(n_buckets), self.spark.read.schema(
                df.schema
            ).parquet(unbucketed_path)
            buckets.create_bucketed_writer(
                unbucketed_df, self.bucket_by, n_buckets
            ).options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(path)
            self._drop_if_own(unbucketed_path)
        filesystem.write_success_marker(self.spark, path)

    def _drop_own_parts_except(self, live_parts: Sequence[_TablePart]) -> None:
        """Delete superseded parts written by this process, keeping the initial batch and ``live_parts``.

        Called before the next replacement is written, so the previous generation stays available to in-flight readers.
        """
        for part in set(self._parts()) - {*self._first_part(), *live_parts}:
            self._drop_if_own(part.path)

    def _drop_if_own(self, path: str) -> None:
        if path in _owned_paths:
            fs, hadoop_path = filesystem.locate(self.spark, path)
            fs.delete(hadoop_path, True)
            _owned_paths.remove(path)

    def _read(self, parts: Sequence[_TablePart], schema: str) -> DataFrame:
        return self._scan([part.path for part in parts], schema)

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(schema)
        )
        return self.spark.range(1).select(*null_cols).where(lit(False))


class AppendTable(_StoredTable):
    """An append-only table with tiered compaction.

    Every ``PARTS_PER_BUNDLE`` batches are compacted into one bundle, that many bundles into a larger one, and so on.
    Both the number of directories to read and the write amplification grow logarithmically with the batch count.
    An initial batch that is large enough to be bucketed, such as a bulk load, is never rewritten.
    """

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a batch, unless one with the same label is already committed."""
        if not self.has(label):
            self._bundle()
            self._write(df.select(*self.columns), "rows", label)

    def last_batch(self) -> Batch | None:
        """Return the most recently appended batch, or ``None`` if there is none."""
        parts = (
            part
            for part in reversed(self._parts())
            if part.kind == "rows" and self._is_finished(part)
        )
        last_part = next(parts, None)
        return last_part and Batch(
            last_part.label,
            self._read([last_part], self.schema),
            self._rough_size(last_part),
        )

    def _live_parts(self) -> list[_TablePart]:
        live_parts: list[_TablePart] = []
        for part in reversed(self._parts()):
            if (
                not live_parts or part.number < _get_first_batch_number(live_parts[0])
            ) and self._is_finished(part):
                live_parts.insert(0, part)
        return live_parts

    def _combine(
        self, live_parts: list[_TablePart], read_parts: _PartReader
    ) -> DataFrame:
        return read_parts(live_parts, self.schema)

    def _bundle(self) -> None:
        candidates = [
            part
            for i, part in enumerate(self._live_parts())
            if i or part.kind != "rows" or part.n_buckets == 1
        ]
        start = len(candidates)
        for level in count():
            level_parts = [
                part
                for part in candidates[:start]
                if _get_compaction_level(part) <= level
            ]
            if len(level_parts) + (start < len(candidates)) < PARTS_PER_BUNDLE:
                break
            start -= len(level_parts)
        if candidates[start:]:
            self._drop_own_parts_except(candidates)
            self._write(
                self._read(candidates[start:], self.schema),
                "bundle",
                f"{_get_first_batch_number(candidates[start])}.{level}",
            )


def _get_first_batch_number(part: _TablePart) -> int:
    return int(part.label.split(".")[0]) if part.kind == "bundle" else part.number


def _get_compaction_level(part: _TablePart) -> int:
    return int(part.label.split(".")[1]) if part.kind == "bundle" else 0


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per non-null key, bucketed by the key or by columns that are fixed per key.

    A merge writes only the changed rows, so its cost scales with the batch rather than the table; readers apply the
    changes to the latest snapshot. After ``CHANGES_PER_SNAPSHOT`` merges the changes are compacted into one bundle,
    or into a new snapshot once they reach ``1 / CHANGES_PER_SNAPSHOT`` of the snapshot size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, bucket_by or key)
        self.key = list(key)

    def merge(
        self,
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Atomically upsert ``upserts_df`` and delete the keys in ``deletes_df``. Keys must be unique across both."""
        if self.has(label):
            return
        if not self.exists():
            self._write(upserts_df.select(*self.columns), "rows", label)
            return
        changes_df = upserts_df.select(*self.columns, lit(False).alias("_deleted"))
        if deletes_df is not None:
            tombstones_df = deletes_df.select(
                *{*self.key, *self.bucket_by}, lit(True).alias("_deleted")
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, "changes", label)
        self._compact()

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, label: str | None = None
    ) -> None:
        """Replace the stored rows ``old_df`` with the recomputed rows ``new_df``, writing only the differences."""
        value_names = [name for name in self.columns if name not in self.key]

        def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
            return df.select(
                *self.key,
                struct(lit(True).alias("_is_there"), *value_names).alias(struct_name),
            )

        old, new = col("_old"), col("_new")
        diff_df = (
            pack_values(old_df, "_old")
            .join(pack_values(new_df, "_new"), self.key, "full")
            .where(~old.eqNullSafe(new))
        )
        value_cols = (coalesce(new, old)[name].alias(name) for name in value_names)
        changes_df = materialize(
            diff_df.select(*self.key, *value_cols, new.isNull().alias("_deleted"))
        )
        self.merge(
            changes_df.where(~col("_deleted")), changes_df.where("_deleted"), label
        )

    def read_in_ranges(self) -> DataFrame:
        """Like :meth:`read`, but range-partitioned by key. The same shuffle applies the changes to the snapshot."""
        live_parts = self._live_parts()
        snapshot_df = self._read(live_parts[:1], self.schema)
        if len(live_parts) <= 1:
            return snapshot_df.repartitionByRange(*self.key)
        base_df = snapshot_df.withColumns({"_deleted": lit(False), "_number": lit(0)})
        versions_df = base_df.unionByName(
            self._changes(live_parts[1:], self._read)[0]
        ).repartitionByRange(*self.key)
        is_latest = (
            row_number().over(Window.partitionBy(*self.key).orderBy(desc("_number")))
            == 1
        )
        return (
            versions_df.withColumn("_is_live", is_latest & ~col("_deleted"))
            .where("_is_live")
            .select(*self.columns)
        )

    def beside_created(self, column: str, output_column: str) -> DataFrame:
        """Return the current rows, adding each key's ``column`` value from the initial batch as ``output_column``."""
        live_parts = self._live_parts()
        initial_df = self.as_created()
        if len(live_parts) < 2 or live_parts[:1] != self._first_part():
            return self.read().join(
                initial_df.select(*self.key, col(column).alias(output_column)),
                self.key,
                "left",
            )
        # The initial batch is still the snapshot, so a single join yields both the current and the initial values.
        changes_df = self._changes(live_parts[1:], self._read)[1].select(
            *self.key, struct("*").dropFields(*self.key)
        )
        joined_df = initial_df.join(
            changes_df.toDF(*self.key, "_change"), self.key, "full"
        )
        change = col("_change")
        value_names = (name for name in self.columns if name not in self.key)
        value_cols = (
            when(change.isNull(), col(name)).otherwise(change[name]).alias(name)
            for name in value_names
        )
        return joined_df.where(change.isNull() | ~change["_deleted"]).select(
            *self.key, *value_cols, col(column).alias(output_column)
        )

    def clear(self, label: str) -> None:
        """Truncate the table by writing an empty snapshot, unless this label is already committed."""
        if self.exists() and not self.has(label):
            self._drop_own_parts_except(self._live_parts())
            self._write(self._read([], self.schema), "rows", label)

    def forget_history(self) -> list[str]:
        """Compact the table into one snapshot and purge the files that hold deleted or superseded rows.

        Obsolete directories from earlier runs are not deleted; their paths are returned. They are never read again.
        """
        if len(live_parts := self._live_parts()) > 1:
            self._write(self._combine(live_parts, self._read), "rows", None)
        live_parts = self._live_parts()
        for part in set(self._parts()) - set(live_parts):
            self._drop_if_own(part.path)
        return [part.path for part in self._parts() if part not in live_parts]

    def _live_parts(self) -> list[_TablePart]:
        """Return the latest snapshot, the latest change bundle after it, and any subsequent changes."""
        live_parts: list[_TablePart] = []
        for part in reversed(self._parts()):
            is_bundled = (
                bool(live_parts)
                and live_parts[0].kind == "bundle"
                and part.kind != "rows"
            )
            if not is_bundled and self._is_finished(part):
                live_parts.insert(0, part)
                if part.kind == "rows":
                    break
        return live_parts

    def _combine(
        self, live_parts: list[_TablePart], read_parts: _PartReader
    ) -> DataFrame:
        snapshot_df = read_parts(live_parts[:1], self.schema)
        if len(live_parts) <= 1:
            return snapshot_df
        changes_df, latest_df = self._changes(live_parts[1:], read_parts)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        return (
            latest_df.where(~col("_deleted"))
            .select(*self.columns)
            .unionByName(unchanged_df)
        )

    def _changes(
        self, parts: list[_TablePart], read_parts: _PartReader
    ) -> tuple[DataFrame, DataFrame]:
        """Return all changes in ``parts`` and the latest change per key."""
        changes_df = read_parts(parts, f"{self.schema}, _deleted boolean, _number int")
        if len(parts) == 1:
            return changes_df, changes_df
        latest_change = max_by(struct(*changes_df.columns), "_number").alias("row")
        return changes_df, changes_df.groupBy(*self.key).agg(latest_change).select(
            "row.*"
        )

    def _compact(self) -> None:
        live_parts = self._live_parts()
        if len(live_parts) > CHANGES_PER_SNAPSHOT:
            self._drop_own_parts_except(live_parts)
            snapshot_bytes, *change_bytes = map(self._rough_size, live_parts)
            if CHANGES_PER_SNAPSHOT * sum(change_bytes) < snapshot_bytes:
                self._write(
                    self._changes(live_parts[1:], self._read)[1], "bundle", None
                )
            else:
                self._write(self._combine(live_parts, self._read), "rows", None)
