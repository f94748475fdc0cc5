"""Parse user and business profiles from JSON lines and derive the four features of the tree model."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, when

from corater.functions.parsing import (
    json_integer,
    json_number,
    json_string,
    json_strings,
    parse_json_object,
)
from corater.operators import raw_lines
from corater.operators.matrix import RatingMatrix
from corater.session import run_concurrently
from corater.sources.workspace import materialize

FEATURES = (
    "user_review_count",
    "user_average_stars",
    "business_stars",
    "business_review_count",
)
FEATURE_FIELDS = "user_review_count bigint, user_average_stars double, business_stars double, business_review_count bigint"

_READERS = {
    "string": json_string,
    "bigint": json_integer,
    "double": json_number,
    "array<string>": json_strings,
}


@dataclass(frozen=True)
class ProfileSchema:
    """The schema of one profile type: its id key and the data type of each field to read."""

    id_key: str
    values: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The profile columns as a DDL string."""
        return ", ".join(
            f"{key} {data_type}" for key, data_type in self._types().items()
        )

    def classify(self, lines: DataFrame) -> DataFrame:
        """Parse and validate lines, using the output format of :mod:`corater.operators.raw_lines`.

        A line is accepted if it is a single JSON object with a string id. Values of the wrong type become null.
        """
        record = col("_record")
        fields = {
            key: _READERS[data_type](record[key])
            for key, data_type in self._types().items()
        }
        status = (
            when(record.isNull(), "not_a_json_object")
            .when(fields[self.id_key].isNull(), "no_id")
            .otherwise(raw_lines.STATUS_ACCEPTED)
        )
        parsed = lines.withColumn(
            "_record", parse_json_object(col("line"), list(fields))
        )
        return raw_lines.with_status(parsed, status, fields).drop("_record")

    def latest(self, classified: DataFrame) -> DataFrame:
        """Return the latest accepted profile for each id, with its ``line_no`` and the id's ``n_versions``.

        Materialize the input first; otherwise filtering on parsed fields would parse each line again.
        """
        return self.combine(
            raw_lines.accepted(classified).withColumn("n_versions", lit(1))
        )

    def combine(self, versions: DataFrame) -> DataFrame:
        """Merge several results of :meth:`latest` into one row per id."""
        return versions.groupBy(self.id_key).agg(
            *(max_by(key, "line_no").alias(key) for key in self.values),
            F.max("line_no").alias("line_no"),
            F.sum("n_versions").alias("n_versions"),
        )

    def _types(self) -> dict[str, str]:
        return {self.id_key: "string", **self.values}


USER_PROFILE = ProfileSchema(
    "user_id", {"review_count": "bigint", "average_stars": "double"}
)
BUSINESS_PROFILE = ProfileSchema(
    "business_id", {"stars": "double", "review_count": "bigint"}
)


@dataclass(frozen=True)
class Profiles:
    """User and business profiles, one row per id. Both tables are materialized so that joins can split hot keys."""

    users: DataFrame
    businesses: DataFrame

    @classmethod
    def from_lines(cls, user_lines: DataFrame, business_lines: DataFrame) -> "Profiles":
        """Parse profiles from two ``line_no, line`` tables."""

        def load(profile_schema: ProfileSchema, lines: DataFrame) -> DataFrame:
            return materialize(
                profile_schema.latest(materialize(profile_schema.classify(lines)))
            )

        return cls(
            *run_concurrently(
                user_lines.sparkSession,
                lambda: load(USER_PROFILE, user_lines),
                lambda: load(BUSINESS_PROFILE, business_lines),
            )
        )

    def on_keys_of(self, matrix: RatingMatrix) -> "Profiles":
        """Return the profiles of the matrix's users and businesses, with ids replaced by its surrogate keys."""

        def rekey(
            table: DataFrame,
            profile_schema: ProfileSchema,
            key_mapping: DataFrame,
            key_column: str,
        ) -> DataFrame:
            matched = table.join(
                key_mapping.select(profile_schema.id_key, key_column),
                profile_schema.id_key,
            )
            return materialize(
                matched.select(
                    col(key_column).alias(profile_schema.id_key), *profile_schema.values
                )
            )

        return Profiles(
            *run_concurrently(
                self.users.sparkSession,
                lambda: rekey(self.users, USER_PROFILE, matrix.users, "user"),
                lambda: rekey(
                    self.businesses, BUSINESS_PROFILE, matrix.businesses, "item"
                ),
            )
        )

    def user_features(self) -> DataFrame:
        """Return ``user_id`` and the user-level ``FEATURES``."""
        return self.users.select(
            "user_id",
            col("review_count").alias("user_review_count"),
            col("average_stars").alias("user_average_stars"),
        )

    def business_features(self) -> DataFrame:
        """Return ``business_id`` and the business-level ``FEATURES``."""
        return self.businesses.select(
            "business_id",
            col("stars").alias("business_stars"),
            col("review_count").alias("business_review_count"),
        )

    def add_features(self, df: DataFrame) -> DataFrame:
        """Append the ``FEATURES`` of each row's user and business, filling missing profiles or values with 0."""
        joined = df.join(self.user_features(), "user_id", "left")
        joined = joined.join(self.business_features(), "business_id", "left")
        return joined.select(*df.columns, *FEATURES).fillna(0, list(FEATURES))


def feature_array() -> Column:
    """Return the ``FEATURES`` as one array of 32-bit floats."""
    return array(*(col(name).cast("float") for name in FEATURES))
