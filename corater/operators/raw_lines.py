"""Validate raw CSV lines and classify them as accepted or rejected.

Fields are split on every comma and quoting is ignored, so an unbalanced quote cannot corrupt adjacent records. The
classifiers replace ``line`` with ``status``, the typed fields and, for rejected lines only, ``rejected_line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, nullif, when

from corater.functions.parsing import parse_decimal, split_fields
from corater.operators.numbering import with_row_numbers

STATUS_ACCEPTED = "ok"
STATUS_HEADER = "header"


def get_header(lines: DataFrame) -> str | None:
    """Return the first line of a ``line_no, line`` table, or ``None`` if it is empty."""
    first_row = lines.orderBy("line_no").first()
    return first_row.line if first_row else None


def classify_rating_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse ``user_id,business_id,stars`` lines. The fields are null unless the status is ``'ok'``."""
    user_id, business_id, stars = (get("_fields", index) for index in range(3))
    status = (
        when(col("line") == lit(header), STATUS_HEADER)
        .when(stars.isNull(), "too_few_fields")
        .when((user_id == "") | (business_id == ""), "empty_id")
        .when(col("_stars").isNull(), "bad_stars")
        .otherwise(STATUS_ACCEPTED)
    )
    parsed = lines.withColumn("_fields", split_fields(col("line"), 3))
    parsed = parsed.withColumn("_stars", parse_decimal(stars))
    fields = {"user_id": user_id, "business_id": business_id, "stars": col("_stars")}
    return with_status(parsed, status, fields).drop("_fields", "_stars")


def classify_request_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse ``user_id,business_id`` lines. An empty id is null, not a defect: it gets a cold-start answer."""
    user_id, business_id = (get("_fields", index) for index in range(2))
    status = (
        when(col("line") == lit(header), STATUS_HEADER)
        .when(business_id.isNull(), "too_few_fields")
        .otherwise(STATUS_ACCEPTED)
    )
    parsed = lines.withColumn("_fields", split_fields(col("line"), 2))
    fields = {
        "user_id": nullif(user_id, lit("")),
        "business_id": nullif(business_id, lit("")),
    }
    return with_status(parsed, status, fields).drop("_fields")


def with_status(
    lines: DataFrame, status: Column, fields: dict[str, Column]
) -> DataFrame:
    """Add ``status``, keeping the parsed fields of accepted lines and the raw text of rejected ones."""
    output_columns = {
        name: when(col("status") == STATUS_ACCEPTED, value)
        for name, value in fields.items()
    }
    output_columns["rejected_line"] = when(
        ~col("status").isin(STATUS_ACCEPTED, STATUS_HEADER), col("line")
    )
    return lines.withColumn("status", status).withColumns(output_columns).drop("line")


def accepted(classified: DataFrame) -> DataFrame:
    """Return ``line_no`` and the typed fields of the accepted lines."""
    return classified.where(col("status") == STATUS_ACCEPTED).drop(
        "status", "rejected_line"
    )


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return ``line_no, reason, line`` for the lines to quarantine. Headers are expected, so they are excluded."""
    return classified.where(col("rejected_line").isNotNull()).select(
        "line_no", col("status").alias("reason"), col("rejected_line").alias("line")
    )


def number_requests(requests: DataFrame) -> DataFrame:
    """Add ``request_no``, the row number of each request in the prediction file."""
    return with_row_numbers(requests, [], ["line_no"]).select(
        "line_no", col("position").alias("request_no"), "user_id", "business_id"
    )
