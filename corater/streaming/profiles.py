"""Streaming job that upserts profiles from raw JSON lines."""

from pyspark.sql import DataFrame, SparkSession

from corater.operators import raw_lines
from corater.operators.profiles import ProfileSchema
from corater.sources.stored_tables import AppendTable, KeyedTable
from corater.sources.workspace import materialize
from corater.streaming.job import StreamJob


class UpsertProfiles(StreamJob):
    """Upserts the profile with the highest ``line_no`` for each ID, regardless of arrival order."""

    def __init__(self, spark: SparkSession, job_dir: str, profile: ProfileSchema):
        super().__init__(spark, job_dir)
        self.profile = profile
        schema = f"{profile.schema}, line_no bigint, n_versions bigint"
        self.table = KeyedTable(spark, self.path("profiles"), schema, [profile.id_key])
        self.quarantine = AppendTable(
            spark, self.path("quarantine"), "line_no bigint, reason string, line string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.profile.classify(stream_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append(raw_lines.get_rejected_lines(batch_df), label)
        incoming_df = materialize(self.profile.latest(batch_df))
        self.table.merge(
            self.profile.combine(
                self.table.matching(incoming_df).unionByName(incoming_df)
            ),
            label=label,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("line_no")
